"""Queries that load, inspect and validate raw tables and the CSV deliveries in the `export_files` archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keepsight.core.runtime import new_scratch_path
from keepsight.functions import coercion
from keepsight.operators import quality
from keepsight.plans import ingest
from keepsight.sources import checksums, csv_records
from keepsight.sources.deliveries import open_deliveries
from keepsight.sources.schemas import (
    ARCHIVE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    ColumnKind,
)
from keepsight.sources.tables import read_raw_tables, read_table, read_typed, table_path

# Date and timestamp formats used by the upstream systems, most common first.
TIME_FORMATS = (
    "YYYY-MM-DD",
    "YYYY-MM-DD hh:mm:ss",
    "YYYY-MM-DDThh:mm:ss",
    "YYYY-MM-DD hh:mm",
    "MM/DD/YYYY",
    "DD.MM.YYYY",
)


def load_raw_exports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the delivered CSV files into five typed tables and report loaded and rejected row counts."""
    return ingest.load_exports(
        spark, table_path(data_folder, ARCHIVE), new_scratch_path(spark, "tables")
    )


def export_preview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the fields of the first five records in each delivered CSV file."""
    return open_deliveries(spark, table_path(data_folder, ARCHIVE)).preview()


def csv_scan(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return every field of the delivered CSV files, with column types inferred per file."""
    return open_deliveries(spark, table_path(data_folder, ARCHIVE)).typed_cells()


def infer_export_schemas(spark: SparkSession, data_folder: str) -> DataFrame:
    """Infer the schema of each delivered table file to help detect schema drift."""
    records = open_deliveries(spark, table_path(data_folder, ARCHIVE)).records()
    return csv_records.infer_schemas(records.filter("table_name IS NOT NULL"))


def file_checksum_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check that each file in the `checksum_lines` manifest was delivered with the expected checksum."""
    entries = checksums.parse_manifest(read_table(spark, data_folder, "checksum_lines"))
    return checksums.audit_checksums(
        entries, checksums.archive_hashes(read_table(spark, data_folder, ARCHIVE))
    )


def upsert_subscription_exports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert new and corrected subscriptions from the deliveries and return the merged table."""
    existing_df = read_typed(spark, data_folder, SUBSCRIPTIONS)
    target_path = new_scratch_path(spark, SUBSCRIPTIONS.name)
    return ingest.upsert_exports(
        spark, existing_df, table_path(data_folder, ARCHIVE), target_path, SUBSCRIPTIONS
    )


def validate_tables(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the rows that fail each primary key, foreign key, timestamp and boolean check on the five tables."""
    return quality.validate_tables(read_raw_tables(spark, data_folder))


def coerce_timestamps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Coerce the ticket time columns to timestamps, including `reopened_at` if the help desk exports it."""
    time_columns = [*SUPPORT_TICKETS.columns_of(ColumnKind.TIME), "reopened_at"]
    df = coercion.coerce_timestamps(
        read_table(spark, data_folder, SUPPORT_TICKETS.name), time_columns
    )
    return df.select(
        "ticket_id",
        "account_id",
        *(name for name in time_columns if name in df.columns)
    )


def parse_times_by_format(
    spark: SparkSession, data_folder: str, formats: Sequence[str] = TIME_FORMATS
) -> DataFrame:
    """Parse every date and timestamp value in the five tables using the first matching format."""
    return quality.times_by_format(read_raw_tables(spark, data_folder), formats)


def coerce_booleans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Coerce the subscription flags to booleans, including `paused_flag` if the billing system exports it."""
    flag_columns = [*SUBSCRIPTIONS.columns_of(ColumnKind.FLAG), "paused_flag"]
    df = coercion.coerce_booleans(
        read_table(spark, data_folder, SUBSCRIPTIONS.name), flag_columns
    )
    return df.select(
        "subscription_id",
        "account_id",
        *(name for name in flag_columns if name in df.columns)
    )
