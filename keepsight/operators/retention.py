"""Monthly cohort retention, recurring revenue movement and churn reasons."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from keepsight.core.reshape import union_by_name
from keepsight.functions.arithmetic import sum_or_zero
from keepsight.functions.times import truncate_to_month, month_offsets

UNKNOWN_REASON = "unknown"
MOVEMENTS = ("new_cents", "expansion_cents", "contraction_cents", "lost_cents")


def signup_cohort_retention(lifetimes: DataFrame, last_month: date) -> DataFrame:
    """Compute month-end retention rates for each monthly signup cohort through `last_month`.

    `lifetimes` holds accounts with `left_at`. Churned accounts with a null `left_at` are excluded
    because their churn month is unknown.
    """
    cohort_counts = (
        lifetimes.filter("NOT churn_flag OR left_at IS NOT NULL")
        .groupBy(
            truncate_to_month("signup_date").alias("cohort_month"),
            truncate_to_month("left_at").alias("left_in"),
        )
        .count()
    )
    is_retained = isnull("left_in") | (
        col("left_in") > add_months("cohort_month", col("month_offset"))
    )
    return (
        cohort_counts.withColumn(
            "month_offset", explode(month_offsets(col("cohort_month"), lit(last_month)))
        )
        .groupBy("cohort_month", "month_offset")
        .agg(
            F.sum("count").alias("cohort_accounts"),
            sum_or_zero(when(is_retained, col("count"))).alias("remaining_accounts"),
        )
        .withColumn(
            "retention_rate", col("remaining_accounts") / col("cohort_accounts")
        )
    )


def _revenue_changes(
    subscriptions: DataFrame, opening_month: Column, last_month: Column
) -> DataFrame:
    """Compute the net MRR change in cents per account and month, rolling earlier history into `opening_month`."""
    mrr_cents = (col("mrr_amount").cast("decimal(19,2)") * 100).cast("bigint")
    terms = subscriptions.select(
        "account_id",
        truncate_to_month("start_date").alias("starts"),
        truncate_to_month("end_date").alias("ends"),
        mrr_cents.alias("cents"),
    )
    # A subscription that ends before it starts is never active: its two deltas cancel out in the start month.
    deltas = expr(
        "stack(2, starts, cents, if(ends < starts, starts, ends), -cents) AS (month, change)"
    )
    return (
        terms.select("account_id", "starts", deltas)
        .filter(isnotnull("starts") & (col("month") <= last_month))
        .groupBy("account_id", greatest("month", opening_month).alias("month"))
        .agg(sum_or_zero("change").alias("change"))
    )


def monthly_revenue_movement(
    subscriptions: DataFrame, accounts: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build the monthly MRR bridge: opening, new, expansion, contraction, lost and closing revenue.

    Amounts are integer cents, so the bridge reconciles exactly. Each subscription produces a positive
    delta at its start and a negative one at its end, instead of one row per active month.
    """
    range_start = lit(first_month.replace(day=1))
    range_end = lit(last_month)
    change = col("change")
    changes = _revenue_changes(
        subscriptions, add_months(range_start, -1), range_end
    ).join(accounts, "account_id", "semi")
    balances = changes.withColumn(
        "closing", F.sum(change).over(Window.partitionBy("account_id").orderBy("month"))
    )
    movement = (
        when(col("closing") == change, "new_cents")
        .when(col("closing") == 0, "lost_cents")
        .when(change > 0, "expansion_cents")
        .otherwise("contraction_cents")
    )
    movement_totals = balances.groupBy("month", movement.alias("movement")).agg(
        F.sum(change).alias("change")
    )

    calendar_start = subscriptions.sparkSession.range(1).select(
        range_start.alias("month")
    )
    is_current = col("month") == col("month_start")
    return (
        union_by_name([movement_totals, calendar_start])
        .withColumn("step", explode(month_offsets(col("month"), range_end)))
        .withColumn("month_start", add_months("month", col("step")))
        .filter(col("month_start") >= range_start)
        .groupBy("month_start")
        .agg(
            sum_or_zero(when(~is_current, change)).alias("opening_cents"),
            *(
                sum_or_zero(when(is_current & (col("movement") == name), change)).alias(
                    name
                )
                for name in MOVEMENTS
            ),
            sum_or_zero(change).alias("closing_cents"),
        )
    )


def churn_reasons_and_refunds(
    churn_events: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate churn events of known accounts by month and reason, with refunds and churned account counts."""
    reason = coalesce("churn_reason", lit(UNKNOWN_REASON))
    by_account = (
        churn_events.filter("churn_date IS NOT NULL")
        .groupBy(
            "account_id",
            truncate_to_month("churn_date").alias("month_start"),
            reason.alias("churn_reason"),
        )
        .agg(count("*").alias("events"), F.sum("refund_amount").alias("refund"))
    )
    event_count = F.sum("events")
    return (
        by_account.join(accounts.select("account_id", "churn_flag"), "account_id")
        .groupBy("month_start", "churn_reason")
        .agg(
            event_count.alias("event_count"),
            (
                event_count / F.sum(event_count).over(Window.partitionBy("month_start"))
            ).alias("month_share"),
            count("*").alias("account_count"),
            count_if("churn_flag").alias("churned_accounts"),
            sum_or_zero("refund").alias("total_refund"),
        )
    )
