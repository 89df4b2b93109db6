"""Exact quantiles for many columns, without sorting a column or holding one in memory.

Each pass builds a histogram with the count, min and max of each bin, and keeps only the bins
that contain a target rank. A bin whose min equals its max is resolved. The rest are subdivided
in the next pass. Two passes suffice for millions of values and three for billions, and only
histograms are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    log2,
    rint,
    signum,
    var_pop,
    when,
)

from keepsight.core.reshape import numbers_as_rows
from keepsight.core.runtime import create_local_dataframe, run_in_parallel
from keepsight.functions.names import named

_BINS_PER_POWER_OF_TWO = 128
_BINS_PER_REFINEMENT = 65_536
_SMALLEST_EXPONENT = -1075


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics for a column. If it has no values, all statistics except the two counts are None."""

    quantiles: tuple[float | None, ...]
    count: int = 0
    missing: int = 0
    mean: float | None = None
    population_variance: float | None = None
    minimum: float | None = None
    maximum: float | None = None


def _log_bin_index(value: Column) -> Column:
    """Return a log-scale bin index that is non-decreasing in `value` and needs no known value range."""
    magnitude = rint((log2(F.abs(value)) - _SMALLEST_EXPONENT) * _BINS_PER_POWER_OF_TWO)
    return coalesce(signum(value) * magnitude, lit(0.0))


def _find_quantile_bins(
    values: DataFrame, bin_index: Column, probabilities: Sequence[float]
) -> list[Row]:
    """Subdivide each parent bin, identified by `first_rank`, and return at most two bins per quantile."""
    parent_window = Window.partitionBy("feature", "first_rank")
    histogram_df = values.groupBy(
        "feature", "first_rank", "value_count", bin_index
    ).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    ranked_bins_df = histogram_df.select(
        "feature",
        (
            col("first_rank")
            + F.sum("size").over(parent_window.orderBy("low"))
            - col("size")
        ).alias("first_rank"),
        coalesce("value_count", F.sum("size").over(parent_window)).alias("value_count"),
        "size",
        "low",
        "high",
    )
    position_exprs = [
        f"(value_count - 1) * {probability!r}D" for probability in probabilities
    ]
    predicates = [
        f"(ceil({pos}) >= first_rank AND floor({pos}) < first_rank + size)"
        for pos in position_exprs
    ]
    return ranked_bins_df.filter(" OR ".join(predicates)).collect()


def _filter_to_bin_range(df: DataFrame, bins: Sequence[Row]) -> DataFrame:
    """Return the values within the range spanned by each column's bins. Columns without bins are not read."""

    def mask_out_of_range(name: str) -> Column:
        column_bins = [b for b in bins if b.feature == name]
        value = named(name).cast("double")
        return when(
            value.between(
                min(b.low for b in column_bins), max(b.high for b in column_bins)
            ),
            value,
        ).alias(name)

    columns = sorted({b.feature for b in bins})
    return numbers_as_rows(df.select(*map(mask_out_of_range, columns)), columns).filter(
        "value IS NOT NULL"
    )


def _resolve_quantile_bins(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> list[Row]:
    """Return single-valued bins covering the ranks adjacent to each quantile position."""
    value = col("value")
    values = numbers_as_rows(df, columns).filter("value IS NOT NULL")
    initial_df = values.withColumns(
        {"first_rank": lit(0), "value_count": lit(None).cast("bigint")}
    )
    bins = _find_quantile_bins(initial_df, _log_bin_index(value), probabilities)
    while unresolved_bins := [b for b in bins if b.low < b.high]:
        parent_bins_df = create_local_dataframe(
            values.sparkSession,
            unresolved_bins,
            "feature string, first_rank bigint, value_count bigint, size bigint, low double, high double",
        )
        low, high = col("low"), col("high")
        # Safe to broadcast: there are at most two parent bins per column and quantile, regardless of table size.
        candidates_df = (
            _filter_to_bin_range(df, unresolved_bins)
            .join(broadcast(parent_bins_df), "feature")
            .filter(value.between(low, high))
        )
        refined_bins = _find_quantile_bins(
            candidates_df,
            F.floor((value - low) / (high - low) * _BINS_PER_REFINEMENT),
            probabilities,
        )
        bins = [b for b in bins if b.low == b.high] + refined_bins
    return bins


def _interpolate(bins: Sequence[Row], position: float) -> float:
    lower, upper = (
        next(b.low for b in bins if 0 <= rank - b.first_rank < b.size)
        for rank in (floor(position), ceil(position))
    )
    return lower if lower == upper else lower + (upper - lower) * (position % 1)


def summarize_columns(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, ColumnSummary]:
    """Return exact summary statistics by column name, ignoring null and NaN. Scans `df` several times.

    Quantile q is linearly interpolated at position q * (n - 1) of the sorted values.
    """
    if not columns:
        return {}
    values = numbers_as_rows(df, columns)
    stats_df = values.groupBy("feature").agg(
        F.count("value"),
        count_if(isnull("value")),
        avg("value"),
        var_pop("value"),
        F.min("value"),
        F.max("value"),
    )
    stats_rows, bins = run_in_parallel(
        df.sparkSession,
        stats_df.collect,
        lambda: _resolve_quantile_bins(df, columns, probabilities),
    )
    summaries = dict.fromkeys(columns, ColumnSummary((None,) * len(probabilities)))
    for name, count, *other_stats in stats_rows:
        column_bins = [b for b in bins if b.feature == name]
        quantiles = tuple(
            _interpolate(column_bins, (count - 1) * q) if count else None
            for q in probabilities
        )
        summaries[name] = ColumnSummary(quantiles, count, *other_stats)
    return summaries
