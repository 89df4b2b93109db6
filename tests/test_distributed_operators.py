"""Tests for the operators that distribute hot keys and large groups across tasks."""

import itertools
import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, spark_partition_id

from keepsight.core import files, quantiles, skew
from keepsight.core.ordering import (
    RANGE_ID_COLUMN,
    partition_by_range,
    with_running_totals,
    with_positions,
)
from keepsight.core.quantiles import summarize_columns
from keepsight.core.runtime import (
    create_local_dataframe,
    materialize,
    new_scratch_path,
    get_shared_folder,
    short_lived_scratch,
    run_in_parallel,
)
from keepsight.core.skew import lookup_join
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return fact and lookup DataFrames; 50% of fact rows are duplicates with key 7 and 10% have a null key."""
    facts_df = spark.range(20_000, numPartitions=40).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 3000 END AS key"
    )
    return facts_df, spark.range(2_500).selectExpr(
        "int(id % 2000) AS key", "id AS detail"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    facts_df, lookup_df = skewed
    assert_same_rows(
        lookup_join(facts_df, lookup_df, "key", how=how),
        facts_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_distributed_across_partitions(skewed):
    partition_counts_df = (
        lookup_join(*skewed, "key")
        .groupBy(spark_partition_id())
        .agg(count_if(col("key") == 7))
    )
    hot_key_counts = [count for _, count in partition_counts_df.collect()]
    assert len(hot_key_counts) == 5
    assert max(hot_key_counts) < 0.45 * sum(hot_key_counts)


def test_join_key_sample_is_cached_for_same_table_and_keys(skewed, monkeypatch):
    facts_df = materialize(skewed[0])
    lookup_df = skewed[1]
    monkeypatch.setattr(
        skew, "_sampled_shares", sampler := Mock(wraps=skew._sampled_shares)
    )
    lookup_join(facts_df, lookup_df, "key")
    lookup_join(facts_df.withColumn("other", lit(1)), lookup_df, "key", how="anti")
    assert sampler.call_count == 1
    lookup_join(facts_df.filter("key != 7"), lookup_df, "key")
    assert sampler.call_count == 2


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        ((path, *_),) = run_in_parallel(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert retained_df.count() == 3


def test_range_partitioning_balances_skewed_group(spark):
    df = spark.range(10_000).selectExpr(
        "int(id % 10 = 0) AS part", "1e-9 * sqrt(id) AS value"
    )
    sizes = [
        row["count"]
        for row in partition_by_range(df, ["part", "value"])
        .groupBy(RANGE_ID_COLUMN)
        .count()
        .collect()
    ]
    assert len(sizes) == 5
    assert max(sizes) < 3_000


def test_running_totals_match_sequential_sum(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), position, rng.randrange(-5, 50))
        for position in range(400)
    ]
    df = create_local_dataframe(spark, rows, "part string, place int, amount int")
    actual = {
        row.place: row
        for row in with_running_totals(
            df, ["part"], [desc("place")], ["amount"]
        ).collect()
    }
    assert len(actual) == len(rows)
    for group in ("a", "b", None):
        positions, amounts = zip(
            *(
                (position, amount)
                for key, position, amount in reversed(rows)
                if key == group
            )
        )
        assert [actual[position].amount_before for position in positions] == [
            0,
            *itertools.accumulate(amounts[:-1]),
        ]
        assert {actual[position].amount_total for position in positions} == {
            sum(amounts)
        }


def test_with_positions_handles_ungrouped_and_empty_input(spark):
    assert all(
        row.position == 99 - row.id
        for row in with_positions(spark.range(100), [], [desc("id")]).collect()
    )
    assert with_positions(spark.range(0), [], ["id"]).count() == 0


def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(3)
    size = 5_001
    columns = {
        "smooth": rng.normal(size=size),
        "long tail": np.exp(rng.normal(scale=40, size=size))
        * rng.choice([-1, 1], size),
        "mostly.zero": rng.choice([0.0, -0.0, 0.0, 3.0], size),
        "last bits": np.append(1 + rng.integers(0, 1_000, size - 1) * 2.0**-52, 1.001),
        "constant": np.full(size, 0.1),
        "gappy": np.where(rng.random(size) < 0.5, np.nan, rng.random(size)),
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"`{name}` double" for name in columns)
    )
    probabilities = [0.0, 0.25, 0.5, 0.9999, 1.0]
    for name, summary in summarize_columns(df, list(columns), probabilities).items():
        values = columns[name][~np.isnan(columns[name])]
        assert (summary.count, summary.missing) == (len(values), size - len(values))
        assert summary.quantiles == pytest.approx(
            np.quantile(values, probabilities), rel=1e-15, abs=0
        )


def test_quantiles_handle_small_all_null_and_empty_input(spark):
    df = create_local_dataframe(
        spark, [(value, None) for value in (4, 1, 3, 2)], "few int, none double"
    )
    summaries = summarize_columns(df, ["few", "none"], [0.25, 0.5, 0.75])
    assert summaries["few"].quantiles == (1.75, 2.5, 3.25)
    assert (summaries["none"].count, summaries["none"].quantiles) == (
        0,
        (None, None, None),
    )
    assert summarize_columns(df.limit(0), ["few"], [0.5])["few"].count == 0


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
    assert new_scratch_path(spark, "stage") != new_scratch_path(spark, "stage")


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_later_quantile_passes_process_only_remaining_candidates(spark, monkeypatch):
    df = spark.range(10_001).selectExpr(
        "1e9 + id AS close", "id AS apart", "id % 3 AS few"
    )
    calls, unpivot = [], quantiles.numbers_as_rows
    monkeypatch.setattr(
        quantiles, "numbers_as_rows", lambda *args: calls.append(args) or unpivot(*args)
    )
    summaries = summarize_columns(df, df.columns, [0.5])
    assert [summary.quantiles for summary in summaries.values()] == [
        (1e9 + 5000,),
        (5000,),
        (1,),
    ]
    candidate_counts = dict(
        unpivot(*calls[-1]).groupBy("feature").agg(F.count("value")).collect()
    )
    assert (
        set(candidate_counts) == {"close", "apart"} and candidate_counts["apart"] < 100
    )
