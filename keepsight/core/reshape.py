"""Helpers to union and unpivot DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from keepsight.functions.names import quote_identifier


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def columns_of_type(frame: DataFrame, *types: type) -> list[str]:
    """Return the names of columns matching any of the given Spark data types."""
    return [field.name for field in frame.schema if isinstance(field.dataType, types)]


def numbers_as_rows(
    frame: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name_column: str = "feature",
) -> DataFrame:
    """Unpivot `columns` into `name_column` and a double `value`, with `keep` as id columns. NaN becomes null."""
    cast_exprs = [
        f"nanvl(double({quote_identifier(name)}), null) AS {quote_identifier(name)}"
        for name in columns
    ]
    wide_df = frame.selectExpr(*keep, *cast_exprs)
    return wide_df.unpivot(
        list(keep), [quote_identifier(name) for name in columns], name_column, "value"
    )


def unpivot_segments(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot non-null values into `segment_column` and a string `segment_value`, with `keep` as id columns."""
    wide_df = frame.selectExpr(
        *keep,
        *(
            f"string({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in columns
        ),
    )
    long_df = wide_df.unpivot(
        list(keep),
        [quote_identifier(name) for name in columns],
        "segment_column",
        "segment_value",
    )
    return long_df.filter("segment_value IS NOT NULL")
