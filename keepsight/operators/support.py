"""Support load relative to product usage, a stronger churn signal than ticket volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from keepsight.core.ordering import with_running_totals
from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.arithmetic import per_unit, sum_or_zero
from keepsight.functions.times import truncate_to_month


def support_friction_accounts(features: DataFrame, top_percent: int = 10) -> DataFrame:
    """Return the accounts with the most tickets per unit of usage in each plan tier.

    `share_below` is the share of the tier with a strictly smaller ratio. Tied accounts are therefore
    included or excluded together, and at most `top_percent` percent of a tier is returned.
    """
    columns = [
        "account_id",
        "plan_tier",
        "churn_flag",
        "ticket_count",
        "total_usage_count",
        "tickets_per_usage",
    ]
    accounts = materialize(features.select(*columns).filter("plan_tier IS NOT NULL"))
    by_ratio = accounts.groupBy("plan_tier", "tickets_per_usage").agg(
        count("*").alias("accounts")
    )
    count_below = col("accounts_before")
    tier_size = col("accounts_total")
    top_ratios = (
        with_running_totals(
            by_ratio, ["plan_tier"], ["tickets_per_usage"], ["accounts"]
        )
        .filter(count_below * 100 >= tier_size * (100 - top_percent))
        .select(
            "plan_tier",
            "tickets_per_usage",
            (count_below / tier_size).alias("share_below"),
        )
    )
    return lookup_join(accounts, top_ratios, "plan_tier", "tickets_per_usage").select(
        *columns, "share_below"
    )


def union_tickets_and_usage(
    support_tickets: DataFrame, feature_usage: DataFrame
) -> DataFrame:
    """Union dated ticket and usage rows, adding `month_start`. Avoids a join so both inputs can be streams."""
    tickets = support_tickets.select(
        "account_id",
        truncate_to_month("submitted_at").alias("month_start"),
        "ticket_id",
    )
    usage = feature_usage.select(
        "subscription_id",
        truncate_to_month("usage_date").alias("month_start"),
        "usage_count",
    )
    return union_by_name([tickets, usage]).filter("month_start IS NOT NULL")


def monthly_sums(events: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute partial ticket and usage totals by account and month for any subset of `union_tickets_and_usage`.

    The result may have multiple rows per account and month. Usage is aggregated before the join to
    `subscription_owners`, so no subscription becomes a hot key.
    """
    tickets = events.filter("account_id IS NOT NULL").groupBy(
        "account_id", "month_start"
    )
    usage = events.groupBy("subscription_id", "month_start").agg(
        sum_or_zero("usage_count").alias("usage_count")
    )
    account_usage = usage.join(owners, "subscription_id").withColumn(
        "usage_count", col("usage_count") * col("copies")
    )
    return union_by_name(
        [
            tickets.agg(count("ticket_id").alias("tickets")),
            account_usage.drop("subscription_id", "copies"),
        ]
    )


def monthly_support_load(sums: DataFrame) -> DataFrame:
    """Compute tickets per unit of usage by account and month from all partial `monthly_sums`, batch or streaming."""
    return (
        sums.groupBy("account_id", "month_start")
        .agg(
            sum_or_zero("tickets").alias("ticket_count"),
            sum_or_zero("usage_count").alias("total_usage_count"),
        )
        .withColumn("tickets_per_usage", per_unit("ticket_count", "total_usage_count"))
    )
