"""The account feature table: revenue, usage and support history as of each account's snapshot.

Each source is aggregated to one row per account before joining. The aggregates are then already
partitioned by account, so joining them needs no additional shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    size,
    when,
)

from keepsight.core.runtime import materialize, run_in_parallel
from keepsight.functions.arithmetic import (
    per_unit,
    share_equal,
    share_true,
    sum_or_zero,
)
from keepsight.operators import snapshots
from keepsight.sources.tables import Tables

DAYS_PER_MONTH = 30

# Maps each ticket priority to its rate feature column.
PRIORITY_RATES = {
    "urgent": "urgent_ticket_rate",
    "high": "high_priority_ticket_rate",
    "medium": "medium_priority_ticket_rate",
    "low": "low_priority_ticket_rate",
}

# Features that default to zero or false for accounts with no activity. Averages, minima and maxima stay null.
ZERO_FILL_COLUMNS = (
    "subscription_count",
    "auto_renew_rate",
    "trial_rate",
    "monthly_billing_rate",
    "annual_billing_rate",
    "total_usage_count",
    "total_usage_duration_secs",
    "unique_features_used",
    "total_error_count",
    "beta_feature_rate",
    "usage_event_count",
    "ticket_count",
    *PRIORITY_RATES.values(),
    "escalation_rate",
)
FALSE_FILL_COLUMNS = ("has_upgrade", "has_downgrade", "has_usage", "has_escalation")

_USAGE_AMOUNTS = ("usage_count", "usage_duration_secs", "error_count")


def subscription_features(subscriptions: DataFrame) -> DataFrame:
    """Aggregate revenue, seat and billing features per account over all input subscriptions."""
    return subscriptions.groupBy("account_id").agg(
        avg("mrr_amount").alias("avg_mrr"),
        F.max("mrr_amount").alias("max_mrr"),
        avg("arr_amount").alias("avg_arr"),
        F.max("arr_amount").alias("max_arr"),
        sum_or_zero("arr_amount").alias("total_arr"),
        avg("seats").alias("avg_seats"),
        F.max("seats").alias("max_seats"),
        count("subscription_id").alias("subscription_count"),
        bool_or("upgrade_flag").alias("has_upgrade"),
        bool_or("downgrade_flag").alias("has_downgrade"),
        share_true("auto_renew_flag").alias("auto_renew_rate"),
        share_true("is_trial").alias("trial_rate"),
        share_equal("billing_frequency", "monthly").alias("monthly_billing_rate"),
        share_equal("billing_frequency", "annual").alias("annual_billing_rate"),
    )


def _usage_sums() -> list[Column]:
    """Return additive aggregate expressions, weighting each row by `copies`."""
    copies = col("copies")
    return [
        F.sum(copies).alias("all_rows"),
        sum_or_zero(when(col("is_beta_feature"), copies)).alias("beta_rows"),
        *(
            sum_or_zero(when(isnotnull(name), copies)).alias(f"{name}_rows")
            for name in ("usage_id", *_USAGE_AMOUNTS)
        ),
        *(
            sum_or_zero(col(name) * copies).alias(f"total_{name}")
            for name in _USAGE_AMOUNTS
        ),
    ]


def _usage_measures(sums: DataFrame) -> DataFrame:
    def build_total_and_avg_exprs(name: str) -> tuple[str, str]:
        return f"total_{name}", f"try_divide(total_{name}, {name}_rows) AS avg_{name}"

    return sums.selectExpr(
        "account_id",
        *build_total_and_avg_exprs("usage_count"),
        *build_total_and_avg_exprs("usage_duration_secs"),
        "unique_features_used",
        *build_total_and_avg_exprs("error_count"),
        "beta_rows / all_rows AS beta_feature_rate",
        "usage_id_rows AS usage_event_count",
        "usage_id_rows > 0 AS has_usage",
    )


def usage_features(usage: DataFrame) -> DataFrame:
    """Aggregate usage volume, distinct product features and errors per account from `usage_at_snapshot` output."""
    feature_count = count_distinct("feature_name").alias("unique_features_used")
    return _usage_measures(
        usage.groupBy("account_id").agg(*_usage_sums(), feature_count)
    )


def usage_sums(usage: DataFrame) -> DataFrame:
    """Compute partial `usage_features` aggregates per account and product feature over any subset of usage."""
    return usage.groupBy("account_id", "feature_name").agg(*_usage_sums())


def add_up_usage(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from `usage_sums` into the `usage_features` result. Supports streaming input.

    Streaming doesn't support distinct counts, so product feature names are collected into a set per account.
    """
    sums = [
        F.sum(name).alias(name)
        for name in parts.drop("account_id", "feature_name").columns
    ]
    feature_count = (
        size(collect_set("feature_name")).cast("bigint").alias("unique_features_used")
    )
    return _usage_measures(parts.groupBy("account_id").agg(*sums, feature_count))


def _submission_measures() -> list[Column]:
    is_submitted = col("submitted_before")
    rates = [
        share_true(when(is_submitted, col("priority").eqNullSafe(priority))).alias(
            feature
        )
        for priority, feature in PRIORITY_RATES.items()
    ]
    return [
        F.sum(when(is_submitted, isnotnull("ticket_id").cast("int"))).alias(
            "ticket_count"
        ),
        *rates,
    ]


def _resolution_measures() -> list[Column]:
    def when_closed(name: str) -> Column:
        return when(col("closed_before"), col(name))

    return [
        avg(when_closed("resolution_time_hours")).alias("avg_resolution_hours"),
        F.max(when_closed("resolution_time_hours")).alias("max_resolution_hours"),
        avg(when_closed("first_response_time_minutes")).alias(
            "avg_first_response_minutes"
        ),
        avg(when_closed("satisfaction_score")).alias("avg_satisfaction_score"),
        F.min(when_closed("satisfaction_score")).alias("min_satisfaction_score"),
        share_true(when_closed("escalation_flag")).alias("escalation_rate"),
        bool_or(when_closed("escalation_flag")).alias("has_escalation"),
    ]


def ticket_submission_features(tickets: DataFrame) -> DataFrame:
    """Compute each account's ticket count and priority mix for tickets submitted before the cutoff."""
    return (
        tickets.filter("submitted_before")
        .groupBy("account_id")
        .agg(*_submission_measures())
    )


def ticket_resolution_features(tickets: DataFrame) -> DataFrame:
    """Compute each account's resolution metrics for tickets closed before the cutoff."""
    return (
        tickets.filter("closed_before")
        .groupBy("account_id")
        .agg(*_resolution_measures())
    )


def support_features(tickets: DataFrame) -> DataFrame:
    """Compute submission and resolution features in one pass over `tickets_at_snapshot` output.

    Tickets still open at the cutoff count as submitted but are excluded from resolution metrics.
    Each feature group is null for accounts with no qualifying tickets.
    """
    return tickets.groupBy("account_id").agg(
        *_submission_measures(), *_resolution_measures()
    )


def fill_defaults(features: DataFrame) -> DataFrame:
    """Fill null counts and rates with zero, and null flags with false, for accounts with no activity."""
    return features.fillna(
        dict.fromkeys(ZERO_FILL_COLUMNS, 0) | dict.fromkeys(FALSE_FILL_COLUMNS, False)
    )


def derived_ratios() -> dict[str, Column]:
    """Return ratios that normalize totals by account age and size. Age-based ratios are null if age is unknown."""
    age_in_months = col("account_age_days") / DAYS_PER_MONTH
    usage_per_day = per_unit("total_usage_count", "account_age_days")
    return {
        "tickets_per_month": per_unit("ticket_count", age_in_months),
        "usage_per_day": usage_per_day,
        "error_rate": per_unit("total_error_count", "total_usage_count"),
        "account_activity_score": usage_per_day * col("unique_features_used"),
        "errors_per_day": per_unit("total_error_count", "account_age_days"),
        "tickets_per_usage": per_unit("ticket_count", "total_usage_count"),
        "tickets_per_feature": per_unit("ticket_count", "unique_features_used"),
        "duration_per_month": per_unit("total_usage_duration_secs", age_in_months),
        "arr_per_subscription": per_unit("total_arr", "subscription_count"),
    }


def build_features_as_of(
    tables: Tables, accounts: DataFrame, cutoff: Column
) -> DataFrame:
    """Add point-in-time features from activity before `cutoff`, a column expression over `accounts`.

    `accounts` is read four times, so it should be materialized.
    """
    cutoffs = accounts.select("account_id", cutoff.alias("cutoff"))
    subscriptions = snapshots.subscriptions_at_snapshot(tables.subscriptions, cutoffs)
    owners = snapshots.subscription_owners(subscriptions, "cutoff")
    # `usage_id` is only checked for null, so replace it with a flag to keep the id out of the largest shuffle.
    usage = tables.feature_usage.withColumn(
        "usage_id", when(isnotnull("usage_id"), True)
    )
    feature_groups = (
        subscription_features(subscriptions),
        usage_features(snapshots.usage_at_snapshot(usage, owners)),
        support_features(
            snapshots.tickets_at_snapshot(tables.support_tickets, cutoffs)
        ),
    )
    features = accounts.withColumn("account_age_days", snapshots.age_before(cutoff))
    for feature_group in feature_groups:
        features = features.join(feature_group, "account_id", "left")
    return fill_defaults(features.drop("signup_date", "left_at")).withColumns(
        derived_ratios()
    )


def account_features(tables: Tables, last_day: date | None = None) -> DataFrame:
    """Build one row per account: its source columns (including extras) and 46 features excluding post-churn activity.

    `last_day` defaults to the last day observed. Churned accounts have a shorter observation window
    than retained ones, so ages and totals partly leak the label. To forecast churn, use
    `history.features_at_fixed_cutoff`.
    """
    end_date, accounts = run_in_parallel(
        tables.accounts.sparkSession,
        lambda: last_day or snapshots.observation_end(tables),
        lambda: materialize(snapshots.lifetimes(tables)),
    )
    return build_features_as_of(tables, accounts, snapshots.final_cutoff(end_date))
