import csv
import hashlib
import io
import os
import random
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from keepsight.core.runtime import create_local_dataframe
from keepsight.plans import feature_tables, ingest
from keepsight.sources.csv_records import RECORD_PATTERN
from keepsight.sources.deliveries import Archive, DropFolder, open_deliveries, read_csv
from keepsight.sources.drop_folders import split_records
from keepsight.sources.schemas import ACCOUNTS, ARCHIVE_SCHEMA, RAW_TABLES
from keepsight.sources.tables import read_table, table_path
from keepsight.streaming.ingest import export_ingest
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql,
    read_table_rows,
    write_files,
)


@pytest.fixture(scope="module")
def awkward_texts(awkward_folder):
    return {
        row["file_path"]: row["file_text"]
        for row in read_table_rows(awkward_folder, "export_files")
    }


@pytest.fixture(scope="module")
def drop_folder(tmp_path_factory, awkward_texts):
    return write_files(tmp_path_factory.mktemp("drop") / "with space", awkward_texts)


def make_archive_df(spark, texts):
    return create_local_dataframe(
        spark,
        [(path, datetime(2025, 1, 1), text) for path, text in texts.items()],
        ARCHIVE_SCHEMA,
    )


def assert_matches_csv_reader(deliveries, texts):
    actual = {}
    for row in sorted(deliveries.records().collect(), key=lambda row: row.position):
        actual.setdefault(row.file_path, []).append(row.fields)
        assert row.header == actual[row.file_path][0]
        assert row.is_header == (len(actual[row.file_path]) == 1)
    expected = {
        path: [
            fields
            for fields in csv.reader(
                io.StringIO(text.encode().decode("utf-8-sig"), newline="")
            )
            if fields
        ]
        for path, text in texts.items()
        if path.endswith(".csv")
    }
    assert actual == {path: records for path, records in expected.items() if records}
    assert set(collect_by_key(deliveries.paths(), "file_path")) == set(expected)


def test_archive_records_match_csv_reader(spark, awkward_folder, awkward_texts):
    assert_matches_csv_reader(
        open_deliveries(spark, table_path(awkward_folder, "export_files")),
        awkward_texts,
    )


def test_folder_records_match_csv_reader(spark, drop_folder, awkward_texts):
    assert_matches_csv_reader(open_deliveries(spark, drop_folder), awkward_texts)


def test_split_records_is_independent_of_chunk_boundaries():
    rng = random.Random(0)
    # Some of these fragments are deliberately malformed CSV.
    fragments = [
        "a",
        "b,",
        ",",
        "\n",
        "\r\n",
        '5" disk',
        ',"x,\r\n""y""",',
        '\n"",',
        "\r",
    ]
    for _ in range(200):
        text = "".join(rng.choices(fragments, k=80))
        assert list(
            split_records(io.StringIO(text, newline=""), lookahead=14)
        ) == re.findall(RECORD_PATTERN, text)


def test_parses_stray_quote_and_very_long_field(spark, tmp_path):
    # The stray quote is synthetic test data.
    texts = {"a.csv": 'id,name\n1,5" disk\n2,"' + 'x""\n' * 100_000 + '"\n3,last'}
    csv.field_size_limit(10**6)
    for deliveries in (
        Archive(make_archive_df(spark, texts)),
        DropFolder(spark, write_files(tmp_path, texts)),
    ):
        assert_matches_csv_reader(deliveries, texts)


@pytest.mark.parametrize("name_length", [4, 40_000], ids=["small file", "40 MB file"])
def test_malformed_quotes_cause_no_data_loss_at_any_file_size(
    spark, tmp_path, name_length
):
    # The stray quote, unterminated quote and extra field are synthetic test data.
    names = dict.fromkeys(range(1000), "n" * name_length) | {
        2: '5" disk',
        4: '"open',
        900: "one,too many",
    }
    texts = {
        "accounts.csv": "account_id,account_name\n"
        + "".join(f"{key},{name}\n" for key, name in names.items())
    }
    for deliveries in (
        Archive(make_archive_df(spark, texts)),
        DropFolder(spark, write_files(tmp_path, texts)),
    ):
        records = deliveries.table_records()
        lengths = (
            records.rows(ACCOUNTS)
            .selectExpr("int(account_id)", "length(account_name)")
            .collect()
        )
        assert sorted(lengths) == [
            (key, len(name)) for key, name in names.items() if key != 900
        ]
        assert records.quarantine().collect() == [
            ("accounts", "accounts.csv", 901, "900,one,too many")
        ]


def test_archive_folder_and_stream_counts_match_including_hidden_and_empty_files(
    spark, tmp_path
):
    texts = {
        "a/accounts.csv": "account_id\nA\n",
        "_late/accounts.csv": "account_id\nB\nB,extra\n",
        "a/.x/_y/accounts.csv": "account_id\nC\nD\n",
        "b/accounts.csv": "",
        "_notes.csv": "x\n1\n",
    }
    expected = dict(zip(texts, [(1, 0), (1, 1), (2, 0), (0, 0)]))
    folder = write_files(tmp_path / "drop", texts)
    for deliveries in (
        Archive(make_archive_df(spark, texts)),
        DropFolder(spark, folder),
    ):
        records = deliveries.table_records()
        loaded = [row.delivery.file_path for row in records.rows(ACCOUNTS).collect()]
        rejected = [row.file_path for row in records.quarantine().collect()]
        paths = collect_by_key(deliveries.table_files(), "file_path")
        assert {
            path: (loaded.count(path), rejected.count(path)) for path in paths
        } == expected
    stream_summary = collect_by_key(
        export_ingest(spark, folder, str(tmp_path / "output")).result(), "file_path"
    )
    assert {
        path: (row.loaded_rows, row.rejected_rows)
        for path, row in stream_summary.items()
    } == expected


def test_folder_preview_and_scan_match_archive(spark, awkward_folder, drop_folder):
    folder = DropFolder(spark, drop_folder)
    assert_same_rows(folder.preview(), run_sql("export_preview", awkward_folder))
    assert_same_rows(folder.typed_cells(), run_sql("csv_scan", awkward_folder))


def test_record_numbering_and_type_inference_skip_many_malformed_records(
    spark, tmp_path
):
    texts = {"a.csv": "n\n7\n" + "too,long\n" * 4500 + "2.5\n"}
    for deliveries in (
        Archive(make_archive_df(spark, texts)),
        DropFolder(spark, write_files(tmp_path, texts)),
    ):
        assert sorted(
            deliveries.preview().select("record_no", "field_text").collect()
        ) == [(1, "7"), (2, "2.5")]
        assert sorted(
            deliveries.typed_cells().select("record_no", "double_value").collect()
        ) == [(1, 7), (2, 2.5)]


@pytest.mark.usefixtures("as_if_large")
def test_large_archived_file_is_split_across_partitions(spark):
    texts = {"a.csv": "".join(f"{number}\n" for number in range(20_000))}
    deliveries = Archive(make_archive_df(spark, texts))
    assert_matches_csv_reader(deliveries, texts)
    assert deliveries.records().select(spark_partition_id()).distinct().count() > 2


def test_deliveries_are_filtered_to_requested_paths(spark, tmp_path):
    selected_texts = {"b 1.csv": "y\n2\n", "large/b.csv": "y\n2\n3\n4\n"}
    texts = selected_texts | {"a.csv": "x\n1\n", "large/a.csv": "x\n1\n2\n3\n"}
    paths_df = create_local_dataframe(
        spark, zip([*selected_texts, "gone.csv"]), "file_path string"
    )
    folder = DropFolder(spark, write_files(tmp_path, texts))
    for deliveries in (Archive(make_archive_df(spark, texts)), folder):
        assert_matches_csv_reader(deliveries.only(paths_df), selected_texts)


def test_folder_load_is_idempotent(spark, tmp_path, awkward_folder, drop_folder):
    ingest.load_exports(spark, drop_folder, str(tmp_path))
    summary = ingest.load_exports(spark, drop_folder, str(tmp_path)).toArrow()
    assert_same_rows(summary, run_sql("load_raw_exports", awkward_folder))
    assert read_table(spark, str(tmp_path), "accounts").columns == list(
        ACCOUNTS.columns
    )
    quarantined = read_table_rows(tmp_path, ingest.QUARANTINE)
    assert len(quarantined) == sum(summary["rejected_rows"].to_pylist()) > 0
    assert all(
        row["record_text"].encode() in Path(drop_folder, row["file_path"]).read_bytes()
        for row in quarantined
    )


def test_missing_table_file_fails_before_any_write(spark, tmp_path):
    source = write_files(
        tmp_path / "drop", {f"{spec.name}.csv": "" for spec in RAW_TABLES[:-1]}
    )
    with pytest.raises(FileNotFoundError, match="delivered for: churn_events$"):
        ingest.load_exports(spark, source, str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()
    with pytest.raises(FileNotFoundError, match="Drop folder"):
        open_deliveries(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="Table accounts"):
        feature_tables.build_feature_table(spark, source, str(tmp_path / "features"))


def test_features_from_prefixed_files_use_latest_account_by_modification_time(
    spark, tmp_path
):
    texts = {f"crm_{spec.name}.csv": "" for spec in RAW_TABLES} | {
        "a/crm_accounts.csv": "seats,account_id,signup_date\n2,A,2024-01-01\n9,,2030-01-01\n",
        "b/crm_accounts.csv": "account_id,seats,signup_date\nA,1,2029-01-01\n",
        "crm_churn_events.csv": "churn_date\n2024-01-11\n",
    }
    source = write_files(tmp_path / "drop", texts)
    os.utime(tmp_path / "drop/b/crm_accounts.csv", (1e9, 1e9))
    (row,) = feature_tables.build_feature_table_from_exports(
        spark, source, str(tmp_path / "out"), "crm_"
    ).collect()
    assert (row.account_id, row.seats, row.account_age_days) == ("A", 2, 10)


def test_read_csv_infers_schema(spark, tmp_path):
    text = 'n,rate.x,ok,note,blank\n1,1,True,"two\nlines, ""quoted""",\nNA,2.5,false,7,null\n'
    df = read_csv(spark, write_files(tmp_path, {"any.csv": text}), "any.csv")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert df.collect() == [
        (1, 1.0, True, 'two\nlines, "quoted"', None),
        (None, 2.5, False, "7", None),
    ]
    with pytest.raises(FileNotFoundError, match="other.csv"):
        read_csv(spark, str(tmp_path), "other.csv")


def test_folder_audit_passes_only_if_all_manifest_checksums_match(spark, tmp_path):
    valid_files = {"a b/table.csv": "x,y\r\n", "_READY": "", "not really.gz": "plain"}
    folder = write_files(
        tmp_path / "the drop", valid_files | {"altered.csv": "new", "unlisted.csv": "?"}
    )
    checksum_lines = [
        f"{hashlib.sha256(text.encode()).hexdigest()}  {path}"
        for path, text in valid_files.items()
    ]
    manifest = "\n".join(["# delivered today", "", *checksum_lines])
    write_files(
        tmp_path,
        {
            "good.txt": manifest,
            "bad.txt": f"{manifest}\r\n{'0' * 64}\taltered.csv\nabc gone.csv\nabc a b\n",
        },
    )

    assert ingest.verify_files(spark, str(tmp_path / "good.txt"), folder)[1]
    audit_df, passed = ingest.verify_files(spark, str(tmp_path / "bad.txt"), folder)
    assert not passed
    statuses = {
        line_id: row.status
        for line_id, row in collect_by_key(audit_df, "line_id").items()
    }
    assert statuses == {
        3: "OK",
        4: "OK",
        5: "OK",
        6: "MISMATCH",
        7: "MISSING",
        8: "MISSING",
    }
