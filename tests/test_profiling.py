import json

import numpy as np
import pytest

from keepsight.operators import adoption, profiling, quality, segments
from keepsight.queries import exploration, retention
from keepsight.sources.schemas import RAW_TABLES
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_raw_tables,
    run_sql,
    read_table_rows,
)


def test_empty_tables_produce_overview_and_validation_rows(spark):
    empty_tables = make_raw_tables(spark)
    overview = collect_by_key(
        profiling.table_overview(empty_tables._asdict()), "table_name"
    )
    assert overview == {
        spec.name: (spec.name, 0, len(spec.columns), 0) for spec in RAW_TABLES
    }
    assert [row[3:] for row in quality.validate_tables(empty_tables).collect()] == [
        (0, 0, True)
    ] * 32
    assert [
        row.row_count
        for row in quality.cutoff_exclusion_audit(empty_tables.typed()).collect()
    ] == [0] * 12


def test_validation_error_reports_missing_column(spark):
    raw = make_raw_tables(spark)
    with pytest.raises(
        ValueError, match="support_tickets lacks the declared columns: priority"
    ):
        quality.validate_tables(
            raw._replace(support_tickets=raw.support_tickets.drop("priority"))
        )


def test_segment_with_only_null_churn_flags_has_null_rate_and_rank(spark):
    rows = [
        ("a", "yes"),
        ("a", None),
        ("b", "1"),
        ("c", "junk"),
        ("d", None),
        (None, "yes"),
    ]
    raw = make_raw_tables(
        spark,
        accounts=[
            {"industry": industry, "churn_flag": flag} for industry, flag in rows
        ],
    )
    rates = collect_by_key(
        segments.churn_rate_by_segment(raw.accounts), "segment_value"
    )
    assert {
        key: (row.account_count, row.churn_rate, row.rate_rank)
        for key, row in rates.items()
    } == {
        "a": (2, 1, 1),
        "b": (1, 1, 1),
        "c": (1, 0, 3),
        "d": (1, None, None),
    }


def test_table_preview_returns_first_rows_in_sort_order(spark, awkward_folder):
    preview = collect_by_key(
        exploration.table_preview(spark, awkward_folder), "table_name", "row_no"
    )
    assert set(preview) == {
        (spec.name, row_no) for spec in RAW_TABLES for row_no in range(1, 6)
    }
    first_accounts = sorted(
        read_table_rows(awkward_folder, "accounts"), key=lambda row: row["account_id"]
    )[:5]
    assert [
        json.loads(preview["accounts", row_no].row_json) for row_no in range(1, 6)
    ] == first_accounts


def assert_quartiles_close_in_rank(row, values):
    rank_tolerance = 0.001 * len(values) + 1
    assert (row.value_count, row.mean) == (len(values), pytest.approx(values.mean()))
    for name, fraction in profiling.QUARTILES.items():
        assert (values < row[name] - 1e-9).sum() <= fraction * len(
            values
        ) + rank_tolerance
        assert (values <= row[name] + 1e-9).sum() >= fraction * len(
            values
        ) - rank_tolerance


def test_approx_quartiles_are_within_tolerance_on_large_input(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "pow(pmod(xxhash64(id), 1000003), 3) AS amount"
    )
    assert_quartiles_close_in_rank(
        profiling.approx_numeric_summary(df).first(), df.toArrow()[0].to_numpy()
    )


def test_approx_quartiles_are_within_tolerance_for_every_feature(spark, awkward_folder):
    features = run_sql("account_features", awkward_folder)
    summary = collect_by_key(
        exploration.approx_numeric_summary(spark, awkward_folder), "feature"
    )
    assert len(summary) == 43
    for name, row in summary.items():
        assert_quartiles_close_in_rank(row, features[name].drop_null().to_numpy())


def test_approx_active_accounts_is_exact_at_low_cardinality(spark, awkward_folder):
    estimates = retention.approx_active_accounts(spark, awkward_folder)
    assert_same_rows(estimates, run_sql("exact_active_accounts", awkward_folder))


def test_approx_active_accounts_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    subscriptions = spark.range(60_000).selectExpr(
        "id AS subscription_id", "string(id) AS account_id"
    )
    usage = spark.range(90_000).selectExpr(
        "id % 30000 + 10000 * (id div 30000) AS subscription_id",
        "'chart' AS feature_name",
        "make_timestamp_ntz(2024, 1 + id div 30000, 5, 0, 0, 0) AS usage_date",
    )
    estimates = (
        adoption.approx_active_accounts(usage, subscriptions)
        .orderBy("month_start")
        .toArrow()
    )
    assert estimates["active_accounts"].to_numpy() == pytest.approx(
        np.full(3, 30_000), rel=0.05
    )
    assert estimates["accounts_to_date"].to_pylist() == pytest.approx(
        [30_000, 40_000, 50_000], rel=0.05
    )
    assert_same_rows(
        adoption.approx_active_accounts(
            usage.union(usage).repartition(3), subscriptions
        ),
        estimates,
    )
