"""Read delivered CSV exports from a drop folder or a Parquet archive of one.

Files are mapped to tables by name, such as `batch-7/accounts.csv`. A table can have any number of
source files, each with its own column order.
"""

from abc import ABC, abstractmethod
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, struct, substring_index, when

from keepsight.core import files
from keepsight.core.runtime import materialize
from keepsight.core.skew import filter_by_key
from keepsight.sources import csv_records, drop_folders
from keepsight.sources.csv_records import RECORDS_PER_CHUNK
from keepsight.sources.schemas import RAW_TABLES, TableSpec


class TableRecords:
    """Records from the tables' source files, read in one pass and materialized with one partition per table."""

    def __init__(self, chunks: DataFrame):
        self._records = csv_records.parse_records(
            materialize(chunks, "table_name", long_rows=True)
        )

    def rows(self, spec: TableSpec) -> DataFrame:
        """Return a table's well-formed records cast to its schema, with a `delivery` key that sorts in arrival order."""
        records = self._records.filter(col("table_name") == spec.name).filter(
            csv_records.is_well_formed()
        )
        delivery = struct("delivered_at", "file_path", "position").alias("delivery")
        raw_df = records.select(
            *(csv_records.get_field(name).alias(name) for name in spec.columns),
            delivery,
        )
        return spec.typed(csv_records.nullify_missing(raw_df, spec.columns))

    def quarantine(self) -> DataFrame:
        """Return the malformed records with their raw text."""
        malformed = self._records.filter(csv_records.is_malformed())
        return malformed.select("table_name", "file_path", "position", "record_text")


class Deliveries(ABC):
    """A set of delivered CSV files. `file_prefix` is the text that precedes the table name in each file name."""

    def __init__(self, delivered_files: DataFrame, file_prefix: str):
        file_name = substring_index("file_path", "/", -1)
        table_name = coalesce(
            *(
                when(file_name == f"{file_prefix}{spec.name}.csv", spec.name)
                for spec in RAW_TABLES
            )
        )
        self._files = delivered_files.filter(
            col("file_path").endswith(".csv")
        ).withColumn("table_name", table_name)

    @abstractmethod
    def _cut_into_runs(self, selected_files: DataFrame) -> DataFrame:
        """Split the selected files into chunks of at most `RECORDS_PER_CHUNK` records."""

    @abstractmethod
    def _openings(self, record_count: int) -> DataFrame:
        """Return one chunk per file that starts with its header and includes its first well-formed records."""

    def _runs(self, selected_files: DataFrame) -> DataFrame:
        """Chunk each file in a single task, then repartition to parallelize the more expensive field parsing."""
        return self._cut_into_runs(selected_files).repartition(
            "file_path", "first_position"
        )

    def only(self, selected_paths: DataFrame) -> Self:
        """Return a copy filtered to the files whose `file_path` is in the given materialized table."""
        filtered = copy(self)
        filtered._files = filter_by_key(self._files, "file_path", selected_paths)
        return filtered

    def paths(self) -> DataFrame:
        """Return the relative `file_path` of every file, including empty files."""
        return self._files.select("file_path")

    def table_files(self) -> DataFrame:
        """Return the `file_path` and `table_name` of each file that maps to a table."""
        return self._files.filter("table_name IS NOT NULL").select(
            "file_path", "table_name"
        )

    def require_all_tables(self) -> dict[str, int]:
        """Return the file count per table, or raise FileNotFoundError listing the tables that have no files."""
        counts = dict(self.table_files().groupBy("table_name").count().collect())
        missing_tables = [spec.name for spec in RAW_TABLES if spec.name not in counts]
        if missing_tables:
            raise FileNotFoundError(
                f"No CSV file was delivered for: {', '.join(missing_tables)}"
            )
        return counts

    def records(self) -> DataFrame:
        """Return one row per record across all files, with `table_name` set if the file maps to a table."""
        return csv_records.parse_records(self._runs(self._files))

    def table_records(self, *specs: TableSpec) -> TableRecords:
        """Read the files for the given tables (all five by default) in a single pass."""
        table_names = [spec.name for spec in specs or RAW_TABLES]
        return TableRecords(
            self._runs(self._files.filter(col("table_name").isin(table_names)))
        )

    def preview(self, record_count: int = 5) -> DataFrame:
        """Return each file's first well-formed records as one row per field, without a shuffle."""
        return csv_records.preview(self._openings(record_count), record_count)

    def typed_cells(self) -> DataFrame:
        """Return one row per field across all files, cast to the type inferred for its column in that file."""
        return csv_records.typed_cells(self._runs(self._files))

    def read(self, file_path: str) -> DataFrame:
        """Read one file with an inferred schema, or raise FileNotFoundError if it was not delivered."""
        selected_files = self._files.filter(col("file_path") == file_path)
        if selected_files.isEmpty():
            raise FileNotFoundError(f"No CSV file named {file_path} was delivered.")
        return csv_records.typed_table(self._runs(selected_files))


class Archive(Deliveries):
    """Deliveries stored in a table with `file_path`, `delivered_at` and `file_text` columns."""

    def __init__(self, archive: DataFrame, file_prefix: str = ""):
        super().__init__(
            archive.select("file_path", "delivered_at", "file_text"), file_prefix
        )

    def _cut_into_runs(self, selected_files: DataFrame) -> DataFrame:
        chunks_expr = f"""transform(
            sequence(0L, size(texts), {RECORDS_PER_CHUNK}),
            start -> struct(start AS first_position, slice(texts, start + 1, {RECORDS_PER_CHUNK}) AS texts)
        )"""
        metadata_columns = ("file_path", "delivered_at", "table_name", "header_text")
        return self._whole_files(selected_files).selectExpr(
            *metadata_columns, f"inline({chunks_expr})"
        )

    def _openings(self, record_count: int) -> DataFrame:
        return self._whole_files(self._files).withColumn("first_position", lit(0))

    @staticmethod
    def _whole_files(selected_files: DataFrame) -> DataFrame:
        records = selected_files.withColumn(
            "texts", csv_records.extract_record_texts(col("file_text"))
        ).drop("file_text")
        return records.withColumn("header_text", get("texts", 0))


class DropFolder(Deliveries):
    """CSV files under a folder, listed at construction. Each file's modification time is its delivery time."""

    def __init__(self, spark: SparkSession, folder: str, file_prefix: str = ""):
        self._uri = files.to_arrow_uri(
            spark, files.require_path(spark, folder, "Drop folder")
        )
        super().__init__(
            materialize(drop_folders.list_files(spark, self._uri, ".csv")), file_prefix
        )

    def _cut_into_runs(self, selected_files: DataFrame) -> DataFrame:
        return drop_folders.read_chunks(selected_files, self._uri)

    def _openings(self, record_count: int) -> DataFrame:
        return drop_folders.read_chunks(
            self._files, self._uri, first_well_formed=record_count
        )


def is_archive(location: str) -> bool:
    """Return whether a location refers to a Parquet archive rather than a drop folder."""
    return location.rstrip("/").endswith(".parquet")


def open_deliveries(
    spark: SparkSession, location: str, file_prefix: str = ""
) -> Deliveries:
    """Open a location as an archive if it ends in `.parquet`, and as a drop folder otherwise."""
    if is_archive(location):
        return Archive(
            spark.read.parquet(files.require_path(spark, location, "Archive")),
            file_prefix,
        )
    return DropFolder(spark, location, file_prefix)


def read_csv(spark: SparkSession, location: str, file_name: str) -> DataFrame:
    """Read a CSV file by its relative path in a drop folder or archive, inferring its schema."""
    return open_deliveries(spark, location).read(file_name)
