"""Point-in-time features at cutoffs shared by all accounts, so the observation window can't leak the label."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    when,
)

from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.arithmetic import zero_if_null
from keepsight.functions.times import (
    days,
    timestamp_ntz_literal,
    truncate_to_month,
    month_offsets,
)
from keepsight.operators import snapshots
from keepsight.operators.features import build_features_as_of
from keepsight.sources.tables import Tables

HORIZON_DAYS = 90

_USAGE_SUMS = ("usage_event_count", "total_usage_count", "total_error_count")


def _is_customer_at(cutoff: Column) -> Column:
    """Match accounts signed up and not yet churned at `cutoff`. Churned accounts with no churn date are excluded."""
    return (col("signup_date") < cutoff) & (
        ~col("churn_flag") | (col("left_at") >= cutoff)
    )


def features_at_fixed_cutoff(
    tables: Tables, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build model inputs for customers active at `cutoff`, with `label` 1 for those who churned within the horizon."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    churns_in_horizon = coalesce(
        col("left_at") < cutoff_ts + days(horizon_days), lit(False)
    )
    customers = snapshots.lifetimes(tables).filter(_is_customer_at(cutoff_ts))
    model_inputs = customers.drop("account_id", "account_name", "churn_flag")
    accounts = customers.select(
        "account_id", churns_in_horizon.cast("int").alias("label"), model_inputs["*"]
    )
    usage_before_cutoff = tables.feature_usage.filter(col("usage_date") < cutoff_ts)
    return build_features_as_of(
        tables._replace(feature_usage=usage_before_cutoff),
        materialize(accounts),
        cutoff_ts,
    )


def _first_cutoff_after(time_col: str, min_cutoff: Column) -> Column:
    """Return the first monthly cutoff after `time_col`. Timestamps before `min_cutoff` map to `min_cutoff`."""
    return when(
        isnotnull(time_col),
        greatest(add_months(truncate_to_month(time_col), 1), min_cutoff),
    )


def _subscription_increments(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select(
        "account_id",
        col("started_by").alias("cutoff_date"),
        isnotnull("subscription_id").cast("int").alias("subscription_count"),
        zero_if_null("arr_amount").alias("total_arr"),
    )


def _usage_increments(
    usage: DataFrame, subscriptions: DataFrame, min_cutoff: Column
) -> DataFrame:
    """Compute usage increments, effective at the first cutoff after both the usage and its subscription start.

    A single aggregation over grouping sets yields the monthly sums and each product feature's first
    month, when it increments the account's distinct feature count.
    """
    dated_usage = usage.withColumn(
        "used_by", _first_cutoff_after("usage_date", min_cutoff)
    )
    account_usage = lookup_join(
        dated_usage,
        snapshots.subscription_owners(subscriptions, "started_by"),
        "subscription_id",
    )
    cutoff = greatest("used_by", "started_by")
    valid_usage = account_usage.filter("used_by IS NOT NULL").withColumns(
        {"month": cutoff, "seen_by": cutoff}
    )
    copies = col("copies")
    grouped = valid_usage.groupingSets(
        [["account_id", "month"], ["account_id", "feature_name"]],
        "account_id",
        "month",
        "feature_name",
    ).agg(
        F.min("seen_by").alias("cutoff_date"),
        F.sum(when(isnotnull("usage_id"), copies)).alias("usage_event_count"),
        F.sum(col("usage_count") * copies).alias("total_usage_count"),
        F.sum(col("error_count") * copies).alias("total_error_count"),
    )
    return grouped.select(
        "account_id",
        "cutoff_date",
        *(when(isnotnull("month"), col(name)).alias(name) for name in _USAGE_SUMS),
        isnotnull("feature_name").cast("int").alias("unique_features_used"),
    )


def _ticket_increments(tickets: DataFrame, min_cutoff: Column) -> DataFrame:
    submissions = tickets.select(
        "account_id",
        _first_cutoff_after("submitted_at", min_cutoff).alias("cutoff_date"),
        isnotnull("ticket_id").cast("int").alias("ticket_count"),
    )
    ratings = tickets.filter("satisfaction_score IS NOT NULL").select(
        "account_id",
        _first_cutoff_after("closed_at", min_cutoff).alias("cutoff_date"),
        col("satisfaction_score").alias("rating_sum"),
        lit(1).alias("rating_count"),
    )
    return union_by_name([submissions, ratings])


def _running_totals_by_month(increments: DataFrame, max_cutoff: Column) -> DataFrame:
    """Compute each account's running totals at every cutoff where they change, valid through `last_valid`."""
    monthly = increments.filter(col("cutoff_date") <= max_cutoff).groupBy(
        "account_id", "cutoff_date"
    )
    account_window = Window.partitionBy("account_id").orderBy("cutoff_date")

    def cumsum(name: str) -> Column:
        return F.sum(F.sum(name)).over(account_window)

    return monthly.agg(
        coalesce(
            add_months(lead("cutoff_date").over(account_window), -1), max_cutoff
        ).alias("last_valid"),
        zero_if_null(cumsum("subscription_count")).alias("subscription_count"),
        cumsum("total_arr").alias("total_arr"),
        *(
            zero_if_null(cumsum(name)).alias(name)
            for name in (*_USAGE_SUMS, "unique_features_used", "ticket_count")
        ),
        (cumsum("rating_sum") / cumsum("rating_count")).alias("avg_satisfaction_score"),
    )


def monthly_features(
    tables: Tables, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Build the main point-in-time features for every active customer as of the first of each month.

    Usage is scanned once rather than once per cutoff. Each row becomes an increment at the first
    cutoff after its timestamp, and the increments are accumulated into running totals per account.
    """
    if first_cutoff.day != 1 or last_cutoff.day != 1 or first_cutoff > last_cutoff:
        raise ValueError(
            "The cutoffs must be first days of months, the earlier one first."
        )
    min_cutoff = lit(first_cutoff)
    max_cutoff = lit(last_cutoff)
    subscriptions = tables.subscriptions.withColumn(
        "started_by", _first_cutoff_after("start_date", min_cutoff)
    )
    subscriptions = subscriptions.filter("started_by IS NOT NULL")
    increments = [
        tables.accounts.select(
            "account_id",
            _first_cutoff_after("signup_date", min_cutoff).alias("cutoff_date"),
        ),
        _subscription_increments(subscriptions),
        _usage_increments(tables.feature_usage, subscriptions, min_cutoff),
        _ticket_increments(tables.support_tickets, min_cutoff),
    ]
    totals = _running_totals_by_month(union_by_name(increments), max_cutoff)
    cutoff_ts = col("cutoff_date").cast("timestamp_ntz")
    feature_cols = totals.drop("account_id", "cutoff_date", "last_valid").columns
    lifetimes = snapshots.lifetimes(tables).select(
        "account_id", "signup_date", "churn_flag", "left_at"
    )
    return (
        totals.join(lifetimes, "account_id")
        .withColumn(
            "step", explode(month_offsets(col("cutoff_date"), col("last_valid")))
        )
        .withColumn("cutoff_date", add_months("cutoff_date", col("step")))
        .filter(_is_customer_at(cutoff_ts))
        .select(
            "account_id",
            "cutoff_date",
            snapshots.age_before(cutoff_ts).alias("account_age_days"),
            *feature_cols,
        )
    )
