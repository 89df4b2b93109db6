"""Running totals, row positions and top-N ranking over groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from keepsight.core.runtime import checkpoint
from keepsight.functions.arithmetic import zero_if_null, sum_preceding

RANGE_ID_COLUMN = "_range"


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows evenly by `order_by` and add the partition id as `RANGE_ID_COLUMN`.

    Spark samples the data to choose range boundaries, so the result is checkpointed. This gives every
    consumer the same partitions, even after executor loss.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_before` (sum of the group's preceding rows) and `<col>_total` for each value column.

    A plain window would sort each group in a single task. Instead, sums are computed per range partition
    and offset using one subtotal per group and range. `order_by` must have no ties within a group:
    aggregate equal values first, or add a unique key as a tiebreaker.
    """
    partitioned_df = partition_by_range(df, [*group_cols, *order_by])
    join_key = struct(*group_cols, RANGE_ID_COLUMN).alias("_cell")

    group_window = Window.partitionBy(*group_cols)
    subtotals_df = partitioned_df.groupBy(*group_cols, RANGE_ID_COLUMN).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = subtotals_df.select(
        join_key,
        *(
            sum_preceding(name, group_window.orderBy(RANGE_ID_COLUMN)).alias(
                f"{name}_before"
            )
            for name in value_cols
        ),
        *(
            zero_if_null(F.sum(name).over(group_window)).alias(f"{name}_total")
            for name in value_cols
        ),
    )

    local_window = Window.partitionBy("_cell").orderBy(*order_by)
    running_totals = {
        f"{name}_before": col(f"{name}_before") + sum_preceding(name, local_window)
        for name in value_cols
    }
    # The window needs this shuffle anyway, and the hint prevents a broadcast if Spark underestimates the input size.
    joined_df = partitioned_df.select("*", join_key).join(
        offsets_df.hint("shuffle_hash"), "_cell"
    )
    return joined_df.withColumns(running_totals).drop("_cell", RANGE_ID_COLUMN)


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`."""
    counts_df = with_running_totals(
        df.withColumn("_one", lit(1)), group_cols, order_by, ["_one"]
    )
    return counts_df.withColumnsRenamed(
        {"_one_before": "position", "_one_total": "group_size"}
    ).drop("_one")


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows by `order_by`, ranked from 1. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_column, row_number().over(Window.orderBy(*order_by)))
