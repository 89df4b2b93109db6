"""Test helpers for building small tables and comparing results."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from keepsight.core import files
from keepsight.core.runtime import create_local_dataframe
from keepsight.queries.catalog import all_queries
from keepsight.queries.definitions import build_sql
from keepsight.sources.schemas import RAW_TABLES
from keepsight.sources.tables import Tables

# Force small tables to use the execution plans of large ones, in a time zone with daylight saving time.
LARGE_DATA_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "double": "float64",
    "timestamp_ntz": "timestamp[us]",
}


def make_raw_tables(spark, **rows_by_table):
    """Build the five raw tables from dict rows. Omitted tables are empty, and omitted columns are null."""

    def build_table(spec):
        rows = [
            [row.get(name) for name in spec.columns]
            for row in rows_by_table.get(spec.name, [])
        ]
        return create_local_dataframe(spark, rows, spec.raw_schema)

    return Tables(*map(build_table, RAW_TABLES))


def tables(spark, **rows_by_table):
    """Build the five typed tables from dict rows."""
    return make_raw_tables(spark, **rows_by_table).typed()


def append_parquet_file(folder, table_name, schema, rows):
    """Append dict rows to a table in the data folder as one new Parquet file."""
    path = Path(folder) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    part_number = len(list(path.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)),
        path / f"part-{part_number:03d}.parquet",
    )


def read_table_rows(folder, table_name):
    """Read a table from the data folder as a list of dicts."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def write_files(folder, text_by_path):
    """Write each text to its relative path without newline translation, and return the folder's path."""
    for relative_path, text in text_by_path.items():
        path = Path(folder) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def plan_of(frame):
    """Return a DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(describe=plan_of):
    """Yield a list that captures `describe(df)` for every Parquet write, including materialized stages."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        plans.append(describe(writer._df))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(pattern, after_writing=False):
    """Inject a job failure just before or after `files.write_text` writes to a path matching the pattern."""
    write_text = files.write_text

    def write_with_failure(spark, path, text):
        should_fail = re.search(pattern, path)
        if after_writing or not should_fail:
            write_text(spark, path, text)
        if should_fail:
            raise SimulatedJobFailure(path)

    with patch.object(files, "write_text", write_with_failure):
        yield


@contextmanager
def running_queries(spark, folder, names):
    """Yield result futures by query name. Queries run concurrently because they mostly wait when data is small."""

    def run_query(name):
        return all_queries()[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(name, folder):
    """Run the named SQL definition against a data folder and return an Arrow table."""
    return run_statement(build_sql(name), folder)


def run_statement(sql, folder):
    """Run a DuckDB statement against a data folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def collect_by_key(frame, *keys):
    """Collect a DataFrame's rows into a dict by unique key, using a tuple for a composite key."""
    rows = frame.collect()
    rows_by_key = {
        (row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def _sorted_rows(table):
    is_inexact = [
        pa.types.is_floating(field.type) or pa.types.is_list(field.type)
        for field in table.schema
    ]

    def sort_key(row):
        exact_values = [repr(value) for value, skip in zip(row, is_inexact) if not skip]
        return exact_values, [
            f"{value + 0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have equal columns and rows, ignoring row order and float rounding."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"row {actual_row[:3]}: {mismatches}"


def pairwise_roc_auc(labels, scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))
