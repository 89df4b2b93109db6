"""Helpers for applying computed columns and row selections to DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence, struct, transform

from keepsight.core.runtime import (
    get_broadcast_threshold,
    materialize,
    estimate_source_bytes,
)
from keepsight.functions.names import named


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def compound_key(*parts: Column | str) -> Column:
    """Combine values into a null-safe struct join key, which matches even when a part is null."""
    columns = (named(part) if isinstance(part, str) else part for part in parts)
    return struct(
        *(column.alias(f"part_{index}") for index, column in enumerate(columns))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if array functions in `body` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_name = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_column)
    return with_struct.withColumns(
        {
            field: col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def apply_row_selection(df: DataFrame, key: Column, selection: DataFrame) -> DataFrame:
    """Filter and replicate the wide rows of `df` using a narrow `selection`, shuffling them at most once.

    `selection` has one row per selected `key`, with the number of matching `rows` in `df` and the
    number of `copies` to return. Rows that share a key are deduplicated before being replicated.
    """
    selection = materialize(
        selection.filter(col("copies") > 0).select("key", "rows", "copies")
    )
    key_name = unique_column_name(df, "key")
    copies_name = unique_column_name(df, "copies")
    # The keys in a partition are much smaller than its texts, so use a hash join to avoid sorting.
    join_strategy = (
        "broadcast"
        if estimate_source_bytes(selection) <= get_broadcast_threshold(df.sparkSession)
        else "shuffle_hash"
    )

    def join_selected_keys(selected_keys: DataFrame) -> DataFrame:
        selected_keys = selected_keys.select(
            col("key").alias(key_name), col("copies").alias(copies_name)
        )
        return df.withColumn(key_name, key).join(
            selected_keys.hint(join_strategy), key_name
        )

    selected_rows = join_selected_keys(selection.filter(col("rows") == 1))
    duplicate_keys = selection.filter(col("rows") > 1)
    if not duplicate_keys.isEmpty():
        selected_rows = selected_rows.union(
            join_selected_keys(duplicate_keys).dropDuplicates([key_name])
        )
    return selected_rows.withColumn(
        key_name, explode(sequence(lit(1), copies_name))
    ).drop(key_name, copies_name)
