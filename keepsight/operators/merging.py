"""Upsert logic for delivered records. For each id, the latest delivery replaces the entire row."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, isnotnull, lit, row_number
from pyspark.sql.types import StructType

from keepsight.core.runtime import materialize
from keepsight.core.skew import filter_by_sparse_keys
from keepsight.functions.names import named

# Metadata columns of a merged table: each row's source delivery and the merge action applied.
MERGE_COLUMNS = ("delivery", "merge_action")

_DELIVERY_TYPE = (
    "struct<delivered_at: timestamp_ntz, file_path: string, position: bigint>"
)


def latest_records(records: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by id, keeping the record with the latest `delivery`. Records with a null id are dropped."""
    latest_first = Window.partitionBy(id_column).orderBy(desc("delivery"))
    ranked = records.filter(isnotnull(id_column)).withColumn(
        "_place", row_number().over(latest_first)
    )
    return ranked.filter("_place = 1").drop("_place")


def as_merge_target(df: DataFrame) -> DataFrame:
    """Add the merge metadata columns with a null `delivery`, so any delivered record supersedes these rows."""
    return df.withColumns(
        {"delivery": lit(None).cast(_DELIVERY_TYPE), "merge_action": lit("kept")}
    )


def _conform_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast records to the target schema, which may have integer keys or extra columns (filled with nulls)."""
    padded = records.withColumns(
        {name: lit(None) for name in schema.names if name not in records.columns}
    )
    return padded.select(
        *(
            named(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


class MergePlan(NamedTuple):
    """The rows to upsert into a merge target, and the existing rows they replace."""

    changes: DataFrame
    replaced: DataFrame


def plan_merge(
    target: DataFrame, records: DataFrame, id_column: str | None
) -> MergePlan:
    """Classify records as 'updated' or 'inserted' in a single scan of the target.

    If `id_column` is None, all records are inserted. Otherwise, a record is skipped if the target row came
    from the same or a later delivery, so files can be reprocessed or merged out of order.
    """
    inserts = _conform_to_schema(
        records.withColumn("merge_action", lit("inserted")), target.schema
    )
    latest = materialize(
        inserts if id_column is None else latest_records(inserts, id_column)
    )
    if id_column is None:
        return MergePlan(latest, target.limit(0))
    matched_rows = materialize(filter_by_sparse_keys(target, id_column, latest))
    existing_deliveries = matched_rows.groupBy(id_column).agg(
        F.max("delivery").alias("held_delivery"), lit("updated").alias("held_action")
    )
    changes = (
        latest.join(existing_deliveries, id_column, "left")
        .filter("held_delivery IS NULL OR delivery > held_delivery")
        .withColumn("merge_action", coalesce("held_action", "merge_action"))
        .select(*map(named, target.columns))
    )
    return MergePlan(
        changes, matched_rows.join(changes.select(id_column), id_column, "semi")
    )
