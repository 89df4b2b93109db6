"""Tests that each stream matches its batch result despite out-of-order rows and mid-run restarts."""

import os
import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from keepsight.modeling.bundles import ModelBundle
from keepsight.modeling.fitting import fit_model
from keepsight.modeling.logistic import PenalisedLogisticRegression
from keepsight.operators import features
from keepsight.sources import keyed_table
from keepsight.sources.schemas import (
    ACCOUNTS,
    ARCHIVE_SCHEMA,
    FEATURE_USAGE,
    RAW_TABLES,
    SCORE_LOG_SCHEMA,
)
from keepsight.sources.tables import read_typed, replace_table, table_path
from keepsight.streaming import activity, ingest, scores
from keepsight.streaming.runner import StreamOptions
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_by_key,
    run_sql,
    stopping_at,
    read_table_rows,
    write_files,
    written_plans,
)

SCHEMAS = {spec.name: spec.raw_schema for spec in RAW_TABLES} | {
    "score_log": SCORE_LOG_SCHEMA,
    "export_files": ARCHIVE_SCHEMA,
}


def ingest_archive(spark, data_folder, output_folder):
    return ingest.export_ingest(
        spark, table_path(data_folder, "export_files"), output_folder
    )


def process_all_available(job):
    for query in job.queries:
        query.processAllAvailable()


def write_dataset_without_usage(folder):
    """Write a dataset with account A, its subscription S and an empty usage folder, and return its path."""
    row = {"account_id": "A", "subscription_id": "S", "start_date": "2023-01-01"}
    for table in ("accounts", "subscriptions", "churn_events"):
        append_parquet_file(folder, table, SCHEMAS[table], [row])
    os.mkdir(table_path(folder, FEATURE_USAGE.name))
    return str(folder)


STREAMS = {
    "stream_usage_features": (activity.usage_features, ["feature_usage"]),
    "stream_daily_feature_usage": (activity.daily_feature_usage, ["feature_usage"]),
    "stream_support_load": (
        activity.support_load,
        ["feature_usage", "support_tickets"],
    ),
    "stream_churn_dates": (activity.churn_dates, ["subscriptions", "churn_events"]),
    "stream_activity_spells": (activity.activity_spells, ["feature_usage"]),
    "stream_score_monitor": (scores.score_monitor, ["score_log"]),
    "stream_export_ingest": (ingest_archive, ["export_files"]),
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_with_failures_before_and_after_batch_write(
    spark, tmp_path, awkward_folder, name
):
    start_job, streamed_tables = STREAMS[name]
    data_folder = str(tmp_path / "data")
    output_folder = str(tmp_path / "output")
    rows_by_table = {table: read_table_rows(awkward_folder, table) for table in SCHEMAS}
    for table, rows in rows_by_table.items():
        random.Random(0).shuffle(rows)
        append_parquet_file(
            data_folder,
            table,
            SCHEMAS[table],
            rows[0::3] if table in streamed_tables else rows,
        )

    def append_batch(batch_index):
        for table in streamed_tables:
            append_parquet_file(
                data_folder, table, SCHEMAS[table], rows_by_table[table][batch_index::3]
            )

    with stopping_at("(?<!lookup)/0000000000-changes"), pytest.raises(
        StreamingQueryException
    ):
        start_job(spark, data_folder, output_folder).result()
    append_batch(1)
    with stopping_at("0000000001-changes", after_writing=True), pytest.raises(
        StreamingQueryException
    ):
        start_job(spark, data_folder, output_folder).result()
    append_batch(2)
    assert_same_rows(
        start_job(spark, data_folder, output_folder).result(),
        run_sql(name, awkward_folder),
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_partial_sums_are_emitted_exactly_once(
    spark, tmp_path, awkward_folder, after_writing
):
    with stopping_at("drafts/0000000001", after_writing), pytest.raises(
        StreamingQueryException
    ):
        scores.score_monitor(
            spark, awkward_folder, str(tmp_path), StreamOptions(files_per_batch=2)
        ).result()
    health_df = scores.score_monitor(spark, awkward_folder, str(tmp_path)).result()
    assert_same_rows(health_df, run_sql("stream_score_monitor", awkward_folder))


def test_late_arriving_row_merges_two_spells(spark, tmp_path):
    def append_and_collect_spells(*days):
        for day in days:
            row = {"subscription_id": "S", "usage_date": day, "usage_count": 2}
            append_parquet_file(
                tmp_path, FEATURE_USAGE.name, FEATURE_USAGE.raw_schema, [row]
            )
        job = activity.activity_spells(
            spark,
            str(tmp_path),
            str(tmp_path / "output"),
            StreamOptions(files_per_batch=1),
        )
        return sorted((str(row.first_day), *row[3:]) for row in job.result().collect())

    assert append_and_collect_spells("2024-01-01", "2024-02-01") == [
        ("2024-01-01", 1, 1, 2),
        ("2024-02-01", 1, 1, 2),
    ]
    assert append_and_collect_spells("2024-01-31", "2024-01-31") == [
        ("2024-01-01", 3, 4, 8)
    ]


def test_spells_use_no_state_store_and_rewrite_only_updated_subscriptions(
    spark, tmp_path
):
    for batch in (
        [("S", 1), ("S", 3), ("S", 7), ("T", 1)],
        [("S", 3), ("S", 7), ("S", 9), (None, 5)],
    ):
        rows = [
            {"subscription_id": key, "usage_date": f"2024-01-0{day}"}
            for key, day in batch
        ]
        append_parquet_file(
            tmp_path, FEATURE_USAGE.name, FEATURE_USAGE.raw_schema, rows
        )
        job = activity.activity_spells(
            spark, str(tmp_path), str(tmp_path / "output"), max_gap_days=2
        )
        actual = sorted(
            (row[0], row.first_day.day, row.last_day.day, *row[3:])
            for row in job.result().collect()
        )
        assert not any(query.lastProgress.stateOperators for query in job.queries)
    assert actual == [("S", 1, 3, 2, 3, 0), ("S", 7, 9, 2, 3, 0), ("T", 1, 1, 1, 1, 0)]
    rewritten = pq.read_table(tmp_path / "output/table/0000000001-changes")
    assert rewritten["subscription_id"].to_pylist() == ["S", "S"]


def test_stream_starts_on_empty_folder_and_reads_typed_files(
    spark, tmp_path, awkward_folder
):
    data_folder = str(tmp_path)
    output_folder = str(tmp_path / "output")
    os.mkdir(table_path(data_folder, FEATURE_USAGE.name))
    assert (
        activity.daily_feature_usage(spark, data_folder, output_folder).result().count()
        == 0
    )
    replace_table(
        read_typed(spark, awkward_folder, FEATURE_USAGE),
        table_path(data_folder, FEATURE_USAGE.name),
    )
    daily_df = activity.daily_feature_usage(spark, data_folder, output_folder).result()
    assert_same_rows(daily_df, run_sql("stream_daily_feature_usage", awkward_folder))


def test_running_stream_matches_batch_result_after_compaction(
    spark, tmp_path, awkward_folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    job = activity.usage_features(
        spark,
        awkward_folder,
        str(tmp_path),
        StreamOptions("1 second", files_per_batch=1),
    )
    try:
        process_all_available(job)
        assert_same_rows(job.read(), run_sql("usage_features", awkward_folder))
    finally:
        job.stop()
    assert list(tmp_path.glob("table/0000000002-[w1]*.done"))


@pytest.mark.parametrize("job", [activity.activity_spells, activity.usage_features])
def test_rows_read_and_retained_versions_stay_bounded_over_40_batches(
    spark, tmp_path, configure, monkeypatch, job
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 5)
    data_folder = write_dataset_without_usage(tmp_path / "data")
    output_folder = tmp_path / "output"
    for day in range(40):
        row = {
            "subscription_id": "S",
            "usage_date": str(date(2024, 1, 1) + timedelta(day)),
            "usage_count": 1,
        }
        append_parquet_file(
            data_folder,
            FEATURE_USAGE.name,
            FEATURE_USAGE.raw_schema,
            [row | {"feature_name": str(day)}] * 10,
        )

    def count_input_rows(df):
        return sum(pq.read_metadata(uri).num_rows for uri in df.inputFiles())

    with written_plans(count_input_rows) as rows_read:
        (result,) = (
            job(
                spark,
                data_folder,
                str(output_folder),
                StreamOptions(files_per_batch=1, retained_versions=2),
            )
            .result()
            .collect()
        )
    assert result.total_usage_count == 400
    assert len(rows_read) > 40 and max(rows_read) <= 6
    assert (
        len(list(output_folder.glob("table/*-whole"))) <= 2
        and len(list(output_folder.glob("table/*.done"))) <= 8
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_arriving_after_stream_start_is_spread_across_partitions(
    spark, tmp_path, monkeypatch
):
    data_folder = write_dataset_without_usage(tmp_path / "data")
    partition_sizes = []
    usage_sums = features.usage_sums

    def spy_usage_sums(usage_df):
        partition_sizes.extend(
            count
            for _, count in usage_df.groupBy(spark_partition_id()).count().collect()
        )
        return usage_sums(usage_df)

    monkeypatch.setattr(features, "usage_sums", spy_usage_sums)
    job = activity.usage_features(
        spark, data_folder, str(tmp_path / "output"), StreamOptions("1 second")
    )
    try:
        process_all_available(job)
        for _ in range(8):
            hot_key_row = {
                "subscription_id": "S",
                "usage_date": "2024-02-01",
                "usage_count": 1,
            }
            append_parquet_file(
                tmp_path,
                FEATURE_USAGE.name,
                FEATURE_USAGE.raw_schema,
                [hot_key_row] * 500,
            )
        # Move the folder atomically so that all eight files arrive at once.
        os.replace(
            table_path(tmp_path, FEATURE_USAGE.name),
            table_path(data_folder, FEATURE_USAGE.name),
        )
        process_all_available(job)
        assert job.read().first().total_usage_count == sum(partition_sizes) == 4000
    finally:
        job.stop()
    assert len(partition_sizes) > 2 and max(partition_sizes) <= 2000


def test_drop_folder_ingests_new_files_regardless_of_modification_time(spark, tmp_path):
    source_folder = tmp_path / "drop"
    output_folder = str(tmp_path / "output")
    source_folder.mkdir()
    assert (
        ingest.export_ingest(spark, str(source_folder), output_folder).result().count()
        == 0
    )
    write_files(
        source_folder,
        {
            "day 1/accounts.csv": "account_id,seats\nA,1\nB,2,extra\n",
            "notes.csv": "a\n1\n",
        },
    )
    with stopping_at("output/quarantine/"), pytest.raises(StreamingQueryException):
        ingest.export_ingest(spark, str(source_folder), output_folder).result()
    write_files(source_folder, {"day 2/accounts.csv": "seats,account_id\n3,C"})
    os.utime(source_folder / "day 2/accounts.csv", (1e9, 1e9))
    summary = collect_by_key(
        ingest.export_ingest(spark, str(source_folder), output_folder).result(),
        "file_path",
    )

    assert {path: row[1:] for path, row in summary.items()} == {
        "day 1/accounts.csv": ("accounts", 1, 1, 6),
        "day 2/accounts.csv": ("accounts", 1, 0, 6),
    }
    accounts = collect_by_key(
        ingest.IngestedTables(spark, output_folder).tables().accounts, "account_id"
    )
    assert {key: row.seats for key, row in accounts.items()} == {"A": 1, "C": 3}


def test_streamed_accounts_are_scored_once_and_match_batch_scores(spark, tmp_path):
    df = spark.range(30).selectExpr(
        "string(id) AS account_id", "int(id % 3 = 0) AS label", "id % 6 AS usage"
    )
    features_df = replace_table(df, str(tmp_path / "features"))
    bundle = ModelBundle(
        "Linear", fit_model(features_df, PenalisedLogisticRegression()), 0.45, {}
    )
    paths = (
        str(tmp_path),
        bundle.save(spark, str(tmp_path)),
        str(tmp_path / "features"),
        str(tmp_path / "output"),
    )

    append_parquet_file(
        tmp_path,
        ACCOUNTS.name,
        ACCOUNTS.raw_schema,
        [{"account_id": str(key)} for key in range(20)],
    )
    with stopping_at(".done", after_writing=True), pytest.raises(
        StreamingQueryException
    ):
        scores.start_account_scoring(spark, *paths).result()
    append_parquet_file(
        tmp_path,
        ACCOUNTS.name,
        ACCOUNTS.raw_schema,
        [{"account_id": str(key)} for key in range(20, 31)],
    )
    streamed_df = scores.start_account_scoring(spark, *paths).result().drop("label")

    assert_same_rows(streamed_df, bundle.score(features_df))

    # Account 30 arrived before its features and is scored as soon as they are available.
    features_df = replace_table(
        df.union(spark.sql("SELECT '30', 1, 0L")), str(tmp_path / "features")
    )
    assert_same_rows(
        scores.start_account_scoring(spark, *paths).result().drop("label"),
        bundle.score(features_df),
    )
