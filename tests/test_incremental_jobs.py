"""Tests for incremental jobs, including reruns and recovery after a failure."""

import os
from datetime import date

import pyarrow.compute as pc
import pytest

from keepsight.core import skew
from keepsight.core.runtime import create_local_dataframe
from keepsight.plans import feature_tables, ingest
from keepsight.plans.refresh import FeatureStore
from keepsight.sources import keyed_table
from keepsight.sources.deliveries import Archive, DropFolder
from keepsight.sources.keyed_table import KeyedTable
from keepsight.sources.schemas import RAW_TABLES, SUBSCRIPTIONS
from keepsight.sources.tables import read_table, read_tables
from tests.support import (
    SimulatedJobFailure,
    append_parquet_file,
    assert_same_rows,
    collect_by_key,
    run_sql,
    stopping_at,
    tables,
    write_files,
    written_plans,
)


def test_upsert_replaces_rows_by_key_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    versions = [
        [("a", 1), ("a", 1), (None, 2)],
        [("b", 3), ("b", 4)],
        [("b", 5), ("c", 6)],
        [(None, 7)],
        [("a", 8)],
    ]
    expected = []
    for changes in versions:
        table.upsert(create_local_dataframe(spark, changes, "key string, value int"))
        expected = [row for row in expected if row[0] not in dict(changes)] + changes
        assert sorted(table.read().collect(), key=lambda row: row.value) == expected
    assert table.read(version=0).count() == 3
    assert len({os.path.dirname(path) for path in table.read().inputFiles()}) == 2


@pytest.mark.parametrize("keys", [["id"], []], ids=["keyed", "appended"])
def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    KeyedTable(spark, str(tmp_path)).upsert(spark.range(100_000))
    KeyedTable(spark, str(tmp_path)).upsert(spark.range(-1, 0))
    table = KeyedTable(spark, str(tmp_path), keys, retained_versions=1)
    for version in range(2, 10):
        table.upsert(spark.range(-version, 1 - version))
    assert (table.read().count(), table.read(8).count()) == (100_009, 100_008)

    layer_names = {path.stem for path in tmp_path.glob("*.done")}
    assert {
        "0000000000-changes",
        "0000000001-changes",
    } <= layer_names, "folders of earlier runs are left alone"
    assert len(layer_names) <= 5 and not any("whole" in name for name in layer_names)


def test_versioned_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.range(2), version=0)
    with stopping_at(".done"), pytest.raises(SimulatedJobFailure):
        table.upsert(spark.range(100), version=1)
    assert table.read().count() == 2
    table.upsert(spark.range(3), version=1)
    table.upsert(spark.range(3), version=1)
    assert KeyedTable(spark, str(tmp_path)).read().count() == 5


def test_upsert_exports_is_idempotent_and_ignores_stale_updates(spark, tmp_path):
    initial_tables = tables(
        spark,
        subscriptions=[
            {"subscription_id": key, "seats": 1} for key in ("A", "A", "B", None)
        ],
    )
    source = write_files(
        tmp_path / "drop",
        {"1/subscriptions.csv": "subscription_id,seats\nA,2\nC,3\nC,\n,9\n"},
    )

    def run_upsert():
        merged_df = ingest.upsert_exports(
            spark,
            initial_tables.subscriptions,
            source,
            str(tmp_path / "table"),
            SUBSCRIPTIONS,
        )
        return {
            key: (row.seats, row.merge_action)
            for key, row in collect_by_key(merged_df, "subscription_id").items()
        }

    expected = {
        "A": (2, "updated"),
        "B": (1, "kept"),
        None: (1, "kept"),
        "C": (None, "inserted"),
    }
    assert run_upsert() == expected
    write_files(source, {"2/subscriptions.csv": "subscription_id,seats\nA,50\n"})
    os.utime(f"{source}/2/subscriptions.csv", (1e9, 1e9))
    assert run_upsert() == expected


def test_refresh_matches_full_rebuild_after_failure_and_out_of_order_files(
    spark, tmp_path, awkward_folder
):
    archive_df = read_table(spark, awkward_folder, "export_files")
    store = FeatureStore(spark, str(tmp_path))
    store.initialize(read_tables(spark, awkward_folder))
    with stopping_at("inputs/support_tickets/"), pytest.raises(SimulatedJobFailure):
        store.refresh(Archive(archive_df.filter("day(delivered_at) > 1")))
    assert_same_rows(
        store.features().drop("is_new"), run_sql("account_features", awkward_folder)
    )

    for _ in range(2):
        restarted_store = FeatureStore(spark, str(tmp_path))
        restarted_store.refresh(Archive(archive_df))
        assert_same_rows(
            restarted_store.features(),
            run_sql("refresh_account_features", awkward_folder),
        )


def test_refresh_rewrites_only_affected_accounts(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "store"))
    store.initialize(
        tables(
            spark,
            accounts=[
                {"account_id": key, "signup_date": "2024-01-01"} for key in "ABC"
            ],
            subscriptions=[
                {"subscription_id": key, "account_id": key, "start_date": "2024-01-01"}
                for key in "ABC"
            ],
            feature_usage=[
                {"usage_id": "U", "subscription_id": "A", "usage_date": "2024-02-01"}
            ],
        )
    )
    reassigned_usage = {
        "feature_usage.csv": "usage_id,subscription_id,usage_date\nU,B,2024-02-01\n"
    }
    store.refresh(DropFolder(spark, write_files(tmp_path / "drop", reassigned_usage)))
    refreshed = collect_by_key(store.features(), "account_id")
    assert {key: row.usage_event_count for key, row in refreshed.items()} == {
        "A": 0,
        "B": 1,
        "C": 0,
    }
    rewritten_df = spark.read.parquet(
        str(tmp_path / "store/account_features/0000000001-changes")
    )
    assert set(collect_by_key(rewritten_df, "account_id")) == {"A", "B"}


def test_correction_to_earlier_observation_end_reduces_age_of_unchanged_accounts(
    spark, tmp_path
):
    usage = [
        {"usage_id": "U", "usage_date": "2024-01-31"},
        {"usage_id": "V", "usage_date": "2024-01-11"},
    ]
    store = FeatureStore(spark, str(tmp_path / "store"))
    store.initialize(
        tables(
            spark,
            accounts=[{"account_id": "A", "signup_date": "2024-01-01"}],
            feature_usage=usage,
        )
    )
    corrected_usage = {"feature_usage.csv": "usage_id,usage_date\nU,2024-01-03\n"}
    store.refresh(DropFolder(spark, write_files(tmp_path / "drop", corrected_usage)))
    assert store.features().first().account_age_days == 10


@pytest.mark.usefixtures("as_if_large")
def test_refresh_scans_stored_usage_twice_and_does_not_sample_stored_inputs(
    spark, tmp_path, awkward_folder, monkeypatch
):
    store = FeatureStore(spark, str(tmp_path))
    store.initialize(read_tables(spark, awkward_folder))
    sampled_files, sampler = [], skew._sampled_shares
    monkeypatch.setattr(
        skew,
        "_sampled_shares",
        lambda df: sampled_files.append(df.inputFiles()) or sampler(df),
    )
    with written_plans(lambda df: " ".join(df.inputFiles())) as input_files_per_write:
        store.refresh(Archive(read_table(spark, awkward_folder, "export_files")))
    assert (
        sum(
            "inputs/feature_usage/0000000000" in paths
            for paths in input_files_per_write
        )
        == 2
    )
    assert len(sampled_files) == len(
        set(map(frozenset, sampled_files))
    ) == 3 and "/inputs/" not in str(sampled_files)


def test_stored_rows_are_prefiltered_when_changes_exceed_broadcast_threshold(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(20_000).selectExpr("nullif(id, 0) AS id", "0 AS version"))
    table.upsert(
        spark.range(0, 20_000, 100).selectExpr("nullif(id, 0) AS id", "1 AS version")
    )
    join_input_counts = []
    original_filter = skew.filter_by_key
    monkeypatch.setattr(
        skew,
        "filter_by_key",
        lambda df, *args: join_input_counts.append(df.count())
        or original_filter(df, *args),
    )
    versions = {
        key: row.version for key, row in collect_by_key(table.read(), "id").items()
    }
    assert versions == {key or None: int(key % 100 == 0) for key in range(20_000)}
    assert 200 <= sum(join_input_counts) < 1000


@pytest.mark.parametrize("words", [2, 2**20], ids=["overfull", "roomy"])
def test_refresh_with_bloom_filters_matches_full_rebuild(
    spark, tmp_path, awkward_folder, configure, monkeypatch, words
):
    store = FeatureStore(spark, str(tmp_path))
    store.initialize(read_tables(spark, awkward_folder))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(skew, "_MAX_FILTER_WORDS", words)
    store.refresh(Archive(read_table(spark, awkward_folder, "export_files")))
    assert_same_rows(
        store.features(), run_sql("refresh_account_features", awkward_folder)
    )


def test_backfill_overwrites_only_requested_months(spark, tmp_path, awkward_folder):
    output = str(tmp_path / "history")
    feature_tables.backfill_monthly_features(
        spark, awkward_folder, output, date(2024, 1, 1), date(2024, 4, 1)
    )
    for spec in RAW_TABLES:
        append_parquet_file(
            tmp_path,
            spec.name,
            spec.raw_schema,
            [{"account_id": "new", "signup_date": "2024-02-15"}],
        )
    history_df = feature_tables.backfill_monthly_features(
        spark, str(tmp_path), output, date(2024, 2, 1), date(2024, 3, 1)
    )

    assert set(
        collect_by_key(history_df.filter("account_id = 'new'"), "cutoff_date")
    ) == {date(2024, 3, 1)}
    is_outside_backfill = pc.field("cutoff_date").isin(
        [date(2024, 1, 1), date(2024, 4, 1)]
    )
    expected = run_sql("monthly_feature_backfill", awkward_folder).filter(
        is_outside_backfill
    )
    assert_same_rows(history_df.filter("account_id != 'new'"), expected)
