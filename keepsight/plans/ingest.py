"""Ingest delivered CSV files into typed tables. A `source` is a landing folder or a Parquet archive of one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import parallel_map
from keepsight.functions.arithmetic import sum_or_zero
from keepsight.operators import merging
from keepsight.operators.profiling import count_missing_cells
from keepsight.sources import checksums
from keepsight.sources.deliveries import open_deliveries
from keepsight.sources.keyed_table import KeyedTable
from keepsight.sources.schemas import ACCOUNTS, RAW_TABLES, ColumnKind, TableSpec
from keepsight.sources.tables import Tables, replace_table, table_path

QUARANTINE = "quarantine"


def verify_files(
    spark: SparkSession, manifest: str, folder: str
) -> tuple[DataFrame, bool]:
    """Verify a folder against a SHA-256 manifest. Return the audit and whether every listed file passed."""
    entries = checksums.parse_manifest(checksums.read_manifest(spark, manifest))
    audit_df = checksums.audit_checksums(
        entries, checksums.folder_hashes(entries, folder)
    )
    return audit_df, checksums.audit_passed(audit_df)


def _load_summary(
    spec: TableSpec, loaded_df: DataFrame, file_count: int, rejected_count: int
) -> DataFrame:
    true_flag_count = sum(
        (col(name).cast("int") for name in spec.columns_of(ColumnKind.FLAG)), lit(0)
    )
    return loaded_df.agg(
        lit(spec.name).alias("table_name"),
        lit(file_count).cast("bigint").alias("file_count"),
        count("*").alias("loaded_rows"),
        lit(rejected_count).cast("bigint").alias("rejected_rows"),
        sum_or_zero(count_missing_cells(loaded_df, loaded_df.columns)).alias(
            "null_cells"
        ),
        sum_or_zero(true_flag_count).alias("true_flags"),
        F.max(greatest(*spec.columns_of(ColumnKind.TIME), lit(None))).alias(
            "latest_time"
        ),
    )


def load_exports(
    spark: SparkSession, source: str, output_folder: str, file_prefix: str = ""
) -> DataFrame:
    """Write the five typed tables to a data folder, quarantine malformed records and return a load summary.

    Raises FileNotFoundError before writing anything if a table has no source file.
    """
    deliveries = open_deliveries(spark, source, file_prefix)
    file_counts = deliveries.require_all_tables()
    records = deliveries.table_records()
    outputs = {QUARANTINE: records.quarantine()}
    outputs |= {spec.name: records.rows(spec).drop("delivery") for spec in RAW_TABLES}
    quarantine, *tables = parallel_map(
        spark,
        lambda name: replace_table(outputs[name], table_path(output_folder, name)),
        outputs,
    )
    rejected_counts = dict(quarantine.groupBy("table_name").count().collect())
    return union_by_name(
        _load_summary(
            spec, loaded_df, file_counts[spec.name], rejected_counts.get(spec.name, 0)
        )
        for spec, loaded_df in Tables(*tables).with_specs()
    )


def read_delivered_tables(
    spark: SparkSession, source: str, file_prefix: str = ""
) -> Tables:
    """Read the five typed tables directly from deliveries, deduplicating accounts to the latest record per ID."""
    deliveries = open_deliveries(spark, source, file_prefix)
    deliveries.require_all_tables()
    tables = Tables(*map(deliveries.table_records().rows, RAW_TABLES))
    deduplicated_tables = tables._replace(
        accounts=merging.latest_records(tables.accounts, ACCOUNTS.id_column)
    )
    return Tables(*(df.drop("delivery") for df in deduplicated_tables))


def merge_target(spark: SparkSession, path: str, spec: TableSpec) -> KeyedTable:
    """Return the target table that deliveries are merged into, keyed by its ID column if it has one."""
    return KeyedTable(spark, path, [spec.id_column] if spec.id_column else [])


def upsert_exports(
    spark: SparkSession,
    initial_rows: DataFrame,
    source: str,
    path: str,
    spec: TableSpec,
    file_prefix: str = "",
) -> DataFrame:
    """Upsert a table's deliveries into the table at `path` and return it with each row's `merge_action`.

    The first run seeds the table with the typed `initial_rows`. Later runs merge into the stored table.
    """
    if spec.id_column is None:
        raise ValueError(f"Table {spec.name} has no id to merge by.")
    table = merge_target(spark, path, spec)
    table.upsert(merging.as_merge_target(initial_rows), version=0)
    records = open_deliveries(spark, source, file_prefix).table_records(spec).rows(spec)
    table.upsert(merging.plan_merge(table.read(), records, spec.id_column).changes)
    return table.read().drop("delivery")
