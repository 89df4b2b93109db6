"""Read and write the tables of a data folder. Each is a Parquet file or folder named `<name>.parquet`."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keepsight.core import files
from keepsight.core.runtime import parallel_map
from keepsight.functions.names import named
from keepsight.sources.schemas import RAW_TABLES, TableSpec

_TABLE_CONTENT_PATTERN = re.compile(r"part-|_SUCCESS|_temporary|\.spark-staging-|\w+=")


class Tables(NamedTuple):
    """The five tables of a subscription business."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame

    def with_specs(self) -> Iterator[tuple[TableSpec, DataFrame]]:
        """Return a (spec, DataFrame) pair for each table."""
        return zip(RAW_TABLES, self, strict=True)

    def typed(self) -> "Tables":
        """Return the tables with their timestamp, boolean and numeric columns parsed."""
        return Tables(*(spec.typed(df) for spec, df in self.with_specs()))


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored schema. Raises a FileNotFoundError naming the table if it is missing."""
    return spark.read.parquet(
        files.require_path(spark, table_path(folder, name), f"Table {name}")
    )


def read_typed(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read one of the five tables and parse its timestamp, boolean and numeric columns."""
    return spec.typed(read_table(spark, folder, spec.name))


def read_selected_tables(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the given tables as typed DataFrames, in the order of `specs`."""
    return parallel_map(spark, lambda spec: read_typed(spark, folder, spec), specs)


def read_raw_tables(spark: SparkSession, folder: str) -> Tables:
    """Read all five tables with their stored schemas."""
    return Tables(
        *parallel_map(
            spark, lambda spec: read_table(spark, folder, spec.name), RAW_TABLES
        )
    )


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read all five tables and parse their timestamp, boolean and numeric columns."""
    return Tables(*read_selected_tables(spark, folder, *RAW_TABLES))


def replace_table(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Overwrite the entire Parquet table at `path` and return the written table.

    Raises a FileExistsError if the path contains anything that Spark did not write as part of a table.
    """
    unexpected_entries = [
        name
        for name in files.list_folder(df.sparkSession, path)
        if not _TABLE_CONTENT_PATTERN.match(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not an earlier table, as it holds {unexpected_entries[0]}. Choose another output."
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_columns) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(named, df.columns)) if partition_columns else stored_df
