"""Incrementally ingest CSV deliveries into the five typed tables, processing each file exactly once."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keepsight.core import files
from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import parallel_map, create_local_dataframe
from keepsight.functions.arithmetic import sum_or_zero
from keepsight.operators.profiling import count_missing_cells
from keepsight.sources.deliveries import Archive, Deliveries, DropFolder, is_archive
from keepsight.sources.keyed_table import RETAINED_VERSIONS, KeyedTable
from keepsight.sources.ledger import Ledger
from keepsight.sources.schemas import ARCHIVE_SCHEMA, RAW_TABLES
from keepsight.sources.tables import Tables
from keepsight.streaming.runner import (
    StreamOptions,
    StreamJob,
    parquet_stream,
    start,
    heartbeat_stream,
)


def _rows_by_table(deliveries: Deliveries) -> dict[str, DataFrame]:
    records = deliveries.table_records()
    typed_tables = {
        spec.name: records.rows(spec).select(*spec.columns, "delivery.file_path")
        for spec in RAW_TABLES
    }
    return typed_tables | {
        "quarantine": records.quarantine(),
        "files": deliveries.table_files(),
    }


class IngestedTables:
    """The five typed tables, the quarantine table and the file list. Every row includes its source `file_path`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retained_versions: int = RETAINED_VERSIONS,
    ):
        self._spark = spark
        self._tables = {
            name: KeyedTable(
                spark, f"{folder}/{name}", retained_versions=retained_versions
            )
            for name in (*Tables._fields, "quarantine", "files")
        }

    def version(self) -> int:
        """Return the latest version committed to all tables, or -1 if there is none."""
        return min(table.version() for table in self._tables.values())

    def append(self, deliveries: Deliveries, version: int) -> None:
        """Append a batch to each table that has not yet committed `version`."""
        rows_by_table = _rows_by_table(deliveries)
        parallel_map(
            self._spark,
            lambda name: self._tables[name].upsert(rows_by_table[name], version),
            rows_by_table,
        )

    def read(self, name: str) -> DataFrame:
        """Read one of the five tables, 'quarantine' or 'files'. The result is empty before the first delivery."""
        return (
            self._tables[name].read()
            if self._tables[name].version() >= 0
            else self._empty_tables[name]
        )

    @cached_property
    def _empty_tables(self) -> dict[str, DataFrame]:
        return _rows_by_table(
            Archive(create_local_dataframe(self._spark, [], ARCHIVE_SCHEMA))
        )

    def tables(self) -> Tables:
        """Return the five tables with only their declared columns."""
        return Tables(*(self.read(name).drop("file_path") for name in Tables._fields))

    def file_summary(self) -> DataFrame:
        """Count the loaded rows, quarantined rows and null cells in loaded rows for each table file."""
        dfs = [
            self.read("files"),
            self.read("quarantine").select("file_path", lit(1).alias("rejected_rows")),
        ]
        for spec in RAW_TABLES:
            table_df = self.read(spec.name)
            null_count = count_missing_cells(table_df, list(spec.columns)).alias(
                "null_cells"
            )
            dfs.append(
                table_df.select("file_path", lit(1).alias("loaded_rows"), null_count)
            )
        counts = [
            sum_or_zero(name).alias(name)
            for name in ("loaded_rows", "rejected_rows", "null_cells")
        ]
        return (
            union_by_name(dfs)
            .groupBy("file_path")
            .agg(F.max("table_name").alias("table_name"), *counts)
        )


def export_ingest(
    spark: SparkSession,
    source: str,
    output_folder: str,
    pace: StreamOptions = StreamOptions(),
    file_prefix: str = "",
) -> StreamJob:
    """Ingest new files from a drop folder or an archive table. The job's result is a per-file summary.

    Spark's file stream source skips empty and hidden files. For a drop folder, each trigger
    instead lists the folder once and reads only the files that are not yet in the ledger.
    """
    ingested_tables = IngestedTables(spark, output_folder, pace.retained_versions)
    ledger = Ledger(spark, f"{output_folder}/ledger")

    def ingest_archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingested_tables.append(Archive(batch_df, file_prefix), batch_id)

    def ingest_new_files(_heartbeat_df: DataFrame, _batch_id: int) -> None:
        drop_folder = DropFolder(spark, source, file_prefix)
        for version, batch in ledger.batches(
            drop_folder, ingested_tables.version(), pace.files_per_batch
        ):
            ingested_tables.append(batch, version)

    if is_archive(source):
        query = start(
            parquet_stream(spark, source, ARCHIVE_SCHEMA, pace),
            output_folder,
            ingest_archive_batch,
            pace,
        )
    else:
        files.require_path(spark, source, "Drop folder")
        query = start(heartbeat_stream(spark), output_folder, ingest_new_files, pace)
    return StreamJob([query], ingested_tables.file_summary)
