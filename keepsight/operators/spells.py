"""Sessionization of subscription usage into spells: periods of activity that new rows can extend or merge.

Spark's session windows can't retract a session when a late row merges two. Each spell therefore stores its active
`days` (at most one entry per calendar day), and a subscription's spells are recomputed whenever it gets new rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lag,
    raise_error,
    size,
)

from keepsight.functions.arithmetic import sum_or_zero

MAX_GAP_DAYS = 30


def active_days(feature_usage: DataFrame) -> DataFrame:
    """Compute `row_count` and `total_usage_count` per subscription and `day`."""
    usage = feature_usage.select(
        "subscription_id", col("usage_date").cast("date").alias("day"), "usage_count"
    )
    by_day = usage.dropna(subset=["subscription_id", "day"]).groupBy(
        "subscription_id", "day"
    )
    return by_day.agg(
        count("*").alias("row_count"),
        sum_or_zero("usage_count").alias("total_usage_count"),
    )


def days_of(spells: DataFrame) -> DataFrame:
    """Explode spells into the `active_days` schema. A spell never splits, so its totals go on its first day."""
    days = coalesce(
        "days",
        raise_error(
            "These spells were stored without their days. Use a new output folder."
        ),
    )
    return spells.withColumn("day", explode(days)).selectExpr(
        "subscription_id",
        "day",
        "if(day = first_day, row_count, 0) AS row_count",
        "if(day = first_day, total_usage_count, 0) AS total_usage_count",
    )


def spells_of(days: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Group `active_days` rows into spells, splitting on gaps over `max_gap_days`. Duplicate days are allowed."""
    window = Window.partitionBy("subscription_id").orderBy("day")
    follows_gap = datediff("day", lag("day").over(window)) > max_gap_days
    spell_id = count_if("follows_gap").over(window)
    with_spell_id = days.withColumn("follows_gap", follows_gap).withColumn(
        "spell", spell_id
    )
    spells = with_spell_id.groupBy("subscription_id", "spell").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        size(collect_set("day")).cast("bigint").alias("active_days"),
        F.sum("row_count").alias("row_count"),
        F.sum("total_usage_count").alias("total_usage_count"),
        collect_set("day").alias("days"),
    )
    return spells.drop("spell")
