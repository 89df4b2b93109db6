"""Point-in-time snapshots: each account's as-of time and the activity known at that time.

A churned account's snapshot is taken the day before it churned, so later activity can't leak into
its features. Its `cutoff` is 24 hours after that snapshot and is exclusive.
All functions take typed tables.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    when,
)

from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import parallel_map, materialize
from keepsight.core.skew import lookup_join, prefilter_by_key
from keepsight.functions.arithmetic import clip_lower
from keepsight.functions.times import days, timestamp_ntz_literal, full_days_between
from keepsight.sources.schemas import ColumnKind, TableSpec
from keepsight.sources.tables import Tables

_NO_VALID_TIME_MESSAGE = (
    "No table holds a valid time, so the end of the observation is unknown."
)


def latest_time(spec: TableSpec, df: DataFrame) -> Column:
    """Return the latest valid timestamp in each row, skipping time columns missing from `df`."""
    null_time = lit(None).cast("timestamp_ntz")
    return greatest(
        *(name for name in spec.columns_of(ColumnKind.TIME) if name in df.columns),
        null_time,
        null_time
    )


def _last_day(tables: Tables) -> DataFrame:
    """Return a single row with the `day` of the latest valid timestamp."""
    times = union_by_name(
        df.select(latest_time(spec, df).alias("time"))
        for spec, df in tables.with_specs()
    )
    return times.agg(F.max("time").cast("date").alias("day"))


def get_latest_day(df: DataFrame) -> date:
    """Return the latest `day` in a DataFrame. Raises a ValueError if there is none."""
    ((day,),) = df.agg(F.max("day")).collect()
    if day is None:
        raise ValueError(_NO_VALID_TIME_MESSAGE)
    return day


def observation_end(tables: Tables) -> date:
    """Return the date of the latest valid timestamp in any table. Raises a ValueError if there is none."""
    return get_latest_day(_last_day(tables))


def observation_end_frame(tables: Tables) -> DataFrame:
    """Return the start of the last observed day as a single-row DataFrame. Evaluation fails if there is none."""
    day_start = coalesce(
        col("day").cast("timestamp_ntz"), raise_error(_NO_VALID_TIME_MESSAGE)
    )
    return _last_day(tables).select(day_start.alias("observation_end"))


def _dated_churn_events(churn_events: DataFrame) -> DataFrame:
    event_dates = churn_events.select(
        "account_id", col("churn_date").alias("event_churn_date")
    )
    return event_dates.filter("account_id IS NOT NULL AND event_churn_date IS NOT NULL")


def _cancellations(subscriptions: DataFrame) -> DataFrame:
    cancelled = subscriptions.filter(
        "churn_flag AND account_id IS NOT NULL AND end_date IS NOT NULL"
    )
    return cancelled.select(
        "account_id", col("end_date").alias("subscription_churn_date")
    )


def _earliest_dates_by_account(dates: DataFrame) -> DataFrame:
    return dates.groupBy("account_id").agg(
        *(F.min(name).alias(name) for name in dates.columns[1:])
    )


def first_churn_events(churn_events: DataFrame) -> DataFrame:
    """Return the earliest churn event date for each account that has one."""
    return _earliest_dates_by_account(_dated_churn_events(churn_events))


def first_subscription_churns(subscriptions: DataFrame) -> DataFrame:
    """Return the earliest end date of a cancelled subscription for each account that has one."""
    return _earliest_dates_by_account(_cancellations(subscriptions))


def first_churn_signals(subscriptions: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Return each account's first churn event and cancellation dates, with the earlier as `churn_date`.

    Uses a single shuffle and supports streaming inputs.
    """
    earliest = _earliest_dates_by_account(
        union_by_name(
            [_dated_churn_events(churn_events), _cancellations(subscriptions)]
        )
    )
    return earliest.withColumn(
        "churn_date", least("event_churn_date", "subscription_churn_date")
    )


def churn_dates(
    accounts: DataFrame, subscriptions: DataFrame, churn_events: DataFrame
) -> DataFrame:
    """Return every account's signup date, label and churn signals, whether or not it churned."""
    labels = accounts.select("account_id", "signup_date", "churn_flag")
    return labels.join(
        first_churn_signals(subscriptions, churn_events), "account_id", "left"
    )


def with_left_at(
    accounts: DataFrame, subscriptions: DataFrame, churn_events: DataFrame
) -> DataFrame:
    """Add the churn date as `left_at`. It is null for retained accounts, whose churn signals are false positives."""
    signals = first_churn_signals(subscriptions, churn_events).selectExpr(
        "account_id", "churn_date AS left_at"
    )
    joined = accounts.join(signals, "account_id", "left")
    return joined.withColumn("left_at", when(col("churn_flag"), col("left_at")))


def lifetimes(tables: Tables) -> DataFrame:
    """Return `tables.accounts` with `left_at` added."""
    return with_left_at(tables.accounts, tables.subscriptions, tables.churn_events)


def final_cutoff(last_day: date) -> Column:
    """Return `left_at`, falling back to the end of the last observed day."""
    return coalesce("left_at", timestamp_ntz_literal(last_day) + days(1))


def age_before(cutoff: Column) -> Column:
    """Return the full days from `signup_date` to the cutoff's snapshot, clipped at 0. Null if `signup_date` is null."""
    return clip_lower(full_days_between(col("signup_date"), cutoff - days(1)), 0)


def account_snapshots(tables: Tables) -> DataFrame:
    """Return each account's `snapshot_date`, `cutoff` and `account_age_days`."""
    cutoff = final_cutoff(observation_end(tables))
    return lifetimes(tables).select(
        "account_id",
        (cutoff - days(1)).alias("snapshot_date"),
        cutoff.alias("cutoff"),
        age_before(cutoff).alias("account_age_days"),
    )


def open_ended_cutoffs(accounts: DataFrame, *account_columns: str) -> DataFrame:
    """Return each account's `left_at` as its `cutoff`, falling back to the maximum timestamp."""
    return accounts.select(
        "account_id",
        *account_columns,
        coalesce("left_at", timestamp_ntz_literal(datetime.max)).alias("cutoff")
    )


def activity_cutoffs(tables: Tables, *account_columns: str) -> DataFrame:
    """Return cutoffs that keep the same stored rows as `account_snapshots`, without scanning every table.

    No stored row is later than the last observed day, so retained accounts need no upper bound.
    """
    return open_ended_cutoffs(lifetimes(tables), *account_columns)


def before_cutoff(time_column: str) -> Column:
    """Check that `time_column` is valid and strictly earlier than `cutoff`. The result is never null."""
    return coalesce(col(time_column) < col("cutoff"), lit(False))


def subscriptions_at_snapshot(
    subscriptions: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Join subscriptions to `cutoffs` and keep those that started before their account's cutoff."""
    return lookup_join(subscriptions, cutoffs, "account_id").filter(
        before_cutoff("start_date")
    )


def tickets_at_snapshot(support_tickets: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return tickets submitted or closed before their account's cutoff, with a flag for each condition."""
    flags = {
        "submitted_before": before_cutoff("submitted_at"),
        "closed_before": before_cutoff("closed_at"),
    }
    flagged = lookup_join(support_tickets, cutoffs, "account_id").withColumns(flags)
    return flagged.filter("submitted_before OR closed_before")


def subscription_owners(subscriptions: DataFrame, *extra_columns: str) -> DataFrame:
    """Map subscription ids to accounts, with the number of subscription rows as `copies`.

    Usage counts once per subscription row. Keeping that count as a weight, instead of joining every row,
    prevents heavily duplicated ids from fanning out the usage table.
    """
    with_keys = subscriptions.filter(
        "subscription_id IS NOT NULL AND account_id IS NOT NULL"
    )
    return with_keys.groupBy("subscription_id", "account_id", *extra_columns).agg(
        count("*").alias("copies")
    )


def usage_at_snapshot(usage: DataFrame, owners: DataFrame) -> DataFrame:
    """Return usage before the owning account's cutoff. Each row represents `copies` identical rows."""
    return lookup_join(usage, owners, "subscription_id").filter(
        before_cutoff("usage_date")
    )


def owners_at_snapshot(subscriptions: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return `subscription_owners` for subscriptions started before the cutoff, with the columns of `cutoffs`."""
    subscription_starts = subscriptions.select(
        "subscription_id", "account_id", "start_date"
    )
    extra_columns = cutoffs.drop("account_id").columns
    return subscription_owners(
        subscriptions_at_snapshot(subscription_starts, cutoffs), *extra_columns
    )


def filter_to_accounts(tables: Tables, accounts: DataFrame) -> Tables:
    """Filter the tables to the given materialized accounts, scanning each once and materializing the result.

    To avoid a shuffle, the filter may keep some rows of other accounts. Those rows never join to `accounts`.
    """

    def prefilter_by_account(df: DataFrame) -> DataFrame:
        return materialize(prefilter_by_key(df, "account_id", accounts))

    child_tables = (tables.subscriptions, tables.support_tickets, tables.churn_events)
    subscriptions, support_tickets, churn_events = parallel_map(
        accounts.sparkSession, prefilter_by_account, child_tables
    )
    usage = materialize(
        prefilter_by_key(tables.feature_usage, "subscription_id", subscriptions)
    )
    return Tables(accounts, subscriptions, usage, support_tickets, churn_events)


def usage_before_churn(tables: Tables, *account_columns: str) -> DataFrame:
    """Return `usage_at_snapshot` for a full set of tables, including the requested account columns."""
    owners = owners_at_snapshot(
        tables.subscriptions, activity_cutoffs(tables, *account_columns)
    )
    return usage_at_snapshot(tables.feature_usage, owners)


def explode_copies(weighted: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    return weighted.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
