"""Product adoption metrics: active accounts, feature usage and declining usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    try_divide,
    when,
    xxhash64,
)

from keepsight.core.skew import lookup_join
from keepsight.functions.arithmetic import per_unit, sum_or_zero
from keepsight.functions.times import days, truncate_to_month
from keepsight.operators import snapshots
from keepsight.sources.tables import Tables

# Log2 of the HyperLogLog register count, giving a standard error of about 1.1%.
SKETCH_PRECISION = 13


def falling_adoption_accounts(tables: Tables, period_days: int = 30) -> DataFrame:
    """Return accounts whose usage in the last period before their cutoff is at most half that of the prior period."""
    cutoff = snapshots.final_cutoff(snapshots.observation_end(tables))
    cutoffs = snapshots.lifetimes(tables).select(
        "account_id", "churn_flag", cutoff.alias("cutoff")
    )
    owners = snapshots.owners_at_snapshot(tables.subscriptions, cutoffs)

    def is_in_lookback(period_count: int) -> Column:
        return col("usage_date") >= col("cutoff") - days(period_count * period_days)

    weighted_usage = col("usage_count") * col("copies")
    usage_by_feature = (
        snapshots.usage_at_snapshot(tables.feature_usage, owners)
        .filter(is_in_lookback(2))
        .groupBy(
            "account_id",
            "churn_flag",
            "feature_name",
            is_in_lookback(1).alias("is_recent"),
        )
        .agg(F.sum(weighted_usage).alias("amount"))
    )
    is_recent = col("is_recent")
    prior_usage, recent_usage = (
        sum_or_zero(when(in_period, col("amount")))
        for in_period in (~is_recent, is_recent)
    )
    period_totals = usage_by_feature.groupBy("account_id", "churn_flag").agg(
        prior_usage.alias("prior_usage"),
        recent_usage.alias("recent_usage"),
        try_divide(recent_usage, prior_usage).alias("usage_ratio"),
        count(when(~is_recent, col("feature_name"))).alias("prior_features"),
        count(when(is_recent, col("feature_name"))).alias("recent_features"),
    )
    return period_totals.filter("prior_usage > 0 AND 2 * recent_usage <= prior_usage")


def feature_adoption_by_churn(tables: Tables) -> DataFrame:
    """For each product feature, the shares of churned and retained accounts that used it, and its errors."""
    usage = snapshots.usage_before_churn(tables, "churn_flag")
    cohort_sizes = dict(tables.accounts.groupBy("churn_flag").count().collect())
    usage_by_account = (
        usage.filter("feature_name IS NOT NULL")
        .groupBy("feature_name", "account_id", "churn_flag")
        .agg(
            *(
                F.sum(col(name) * col("copies")).alias(name)
                for name in ("usage_count", "error_count")
            )
        )
    )
    churned_count = count_if("churn_flag")
    retained_count = count_if(~col("churn_flag"))
    return usage_by_account.groupBy("feature_name").agg(
        churned_count.alias("churned_accounts"),
        retained_count.alias("retained_accounts"),
        try_divide(churned_count, lit(cohort_sizes.get(True, 0))).alias(
            "churned_adoption"
        ),
        try_divide(retained_count, lit(cohort_sizes.get(False, 0))).alias(
            "retained_adoption"
        ),
        sum_or_zero("usage_count").alias("total_usage_count"),
        sum_or_zero("error_count").alias("total_error_count"),
        per_unit(sum_or_zero("error_count"), sum_or_zero("usage_count")).alias(
            "error_rate"
        ),
    )


def _estimate_distinct(sketch_col: str) -> Column:
    # A merged sketch is estimated from its registers alone, so the self-union removes any dependence on row order.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def approx_active_accounts(
    feature_usage: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Estimate monthly and cumulative distinct accounts per product feature.

    The cumulative count merges the monthly HyperLogLog sketches, so usage is scanned only once.
    """
    usage = feature_usage.select(
        "subscription_id",
        "feature_name",
        truncate_to_month("usage_date").alias("month_start"),
    )
    owners = snapshots.subscription_owners(subscriptions)
    account_usage = lookup_join(
        usage.filter("feature_name IS NOT NULL"), owners, "subscription_id"
    )
    account_sketch = hll_sketch_agg(xxhash64("account_id"), SKETCH_PRECISION)
    monthly = account_usage.groupBy("feature_name", "month_start").agg(
        account_sketch.alias("in_month")
    )
    window = Window.partitionBy("feature_name").orderBy("month_start")
    cumulative = monthly.filter("month_start IS NOT NULL").withColumn(
        "to_date", hll_union_agg("in_month").over(window)
    )
    return cumulative.select(
        "feature_name",
        "month_start",
        _estimate_distinct("in_month").alias("active_accounts"),
        _estimate_distinct("to_date").alias("accounts_to_date"),
    )


def daily_feature_usage(feature_usage: DataFrame) -> DataFrame:
    """Aggregate usage and errors per calendar day and product feature. Supports streaming input."""
    return (
        feature_usage.filter("feature_name IS NOT NULL")
        .groupBy(col("usage_date").cast("date").alias("usage_day"), "feature_name")
        .agg(
            count("usage_date").alias("row_count"),
            count_if("is_beta_feature").alias("beta_rows"),
            sum_or_zero("usage_count").alias("total_usage_count"),
            sum_or_zero("usage_duration_secs").alias("total_usage_duration_secs"),
            sum_or_zero("error_count").alias("total_error_count"),
        )
        .filter("row_count > 0")
        .withColumn("error_rate", per_unit("total_error_count", "total_usage_count"))
    )
