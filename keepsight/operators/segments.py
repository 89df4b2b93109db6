"""Churn rates by account segment.

These functions take the raw accounts table. An account with a null `churn_flag` counts toward its segment's
size but not its churn rate, and only the raw flag distinguishes it from a retained account.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    desc_nulls_last,
    grouping_id,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from keepsight.core.reshape import unpivot_segments
from keepsight.functions.arithmetic import percent
from keepsight.functions.coercion import to_flag
from keepsight.functions.names import named

REPORT_SEGMENTS = ("industry", "plan_tier")
ACCOUNT_CATEGORIES = ("industry", "country", "referral_source", "plan_tier")


def _with_nullable_churn_flag(raw_accounts: DataFrame) -> DataFrame:
    flag = to_flag(col("churn_flag"), dict(raw_accounts.dtypes)["churn_flag"])
    return raw_accounts.withColumn("churn_flag", when(isnotnull("churn_flag"), flag))


def target_distribution(raw_accounts: DataFrame) -> DataFrame:
    """Return the count and share of churned and retained accounts, excluding those with a null flag."""
    flag = col("churn_flag")
    labels = [
        struct(
            lit(value).alias("churn_flag"),
            count_if(flag == value).alias("account_count"),
        )
        for value in (False, True)
    ]
    counts = _with_nullable_churn_flag(raw_accounts).agg(
        array(*labels).alias("labels"), count(flag).alias("stated")
    )
    nonzero_counts = counts.select(inline("labels"), "stated").filter(
        "account_count > 0"
    )
    return nonzero_counts.select(
        "churn_flag",
        "account_count",
        try_divide("account_count", "stated").alias("share"),
        percent("account_count", "stated").alias("share_pct"),
    )


def churn_rate_by_segment(
    raw_accounts: DataFrame, columns: Sequence[str] = REPORT_SEGMENTS
) -> DataFrame:
    """Compute each segment's size and churn rate, ranked by descending rate within its segment column."""
    churned_count = count_if("churn_flag")
    labeled_count = count("churn_flag")
    rates = (
        unpivot_segments(
            _with_nullable_churn_flag(raw_accounts), columns, ["churn_flag"]
        )
        .groupBy("segment_column", "segment_value")
        .agg(
            count("*").alias("account_count"),
            try_divide(churned_count, labeled_count).alias("churn_rate"),
            percent(churned_count, labeled_count).alias("churn_rate_pct"),
        )
    )
    rank = F.rank().over(
        Window.partitionBy("segment_column").orderBy(desc_nulls_last("churn_rate"))
    )
    return rates.withColumn("rate_rank", when(isnotnull("churn_rate"), rank))


def churn_rate_by_segment_mix(
    raw_accounts: DataFrame, columns: Sequence[str] = ACCOUNT_CATEGORIES
) -> DataFrame:
    """Compute the churn rate for every combination of segment values, including all subtotals.

    A null key marks a subtotal over that column. The cube replicates each input row once per grouping
    set, so the accounts are pre-aggregated at the finest grain first.
    """
    keys = [named(name) for name in columns]
    pre_aggregated = (
        _with_nullable_churn_flag(raw_accounts)
        .groupBy(*keys)
        .agg(
            count("*").alias("accounts"),
            count_if("churn_flag").alias("churned"),
            count("churn_flag").alias("stated"),
        )
    )
    cube = pre_aggregated.cube(*keys).agg(
        F.sum("accounts").alias("account_count"),
        F.sum("churned").alias("churned_count"),
        try_divide(F.sum("churned"), F.sum("stated")).alias("churn_rate"),
        bit_count(grouping_id()).alias("summed_over"),
    )
    null_key_count = sum(key.isNull().cast("int") for key in keys)
    return cube.filter(null_key_count == col("summed_over")).drop("summed_over")
