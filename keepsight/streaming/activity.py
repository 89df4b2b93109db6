"""Streaming jobs for usage, support tickets and churn. Tables that aren't streamed are assumed to be static."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keepsight.core.skew import prune_lookup
from keepsight.operators import adoption, features, snapshots, spells, support
from keepsight.sources.schemas import (
    ACCOUNTS,
    CHURN_EVENTS,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
)
from keepsight.sources.tables import read_selected_tables, read_table
from keepsight.streaming.runner import (
    StreamOptions,
    StreamJob,
    snapshot_lookup,
    start_upsert_stream,
    start_rebuild_stream,
    start_aggregate_stream,
    table_stream,
)


def usage_features(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain usage features per account, excluding usage after the account churned."""
    accounts, subscriptions, churn_events = read_selected_tables(
        spark, data_folder, ACCOUNTS, SUBSCRIPTIONS, CHURN_EVENTS
    )
    cutoffs = snapshots.open_ended_cutoffs(
        snapshots.with_left_at(accounts, subscriptions, churn_events)
    )
    owners = snapshot_lookup(
        snapshots.owners_at_snapshot(subscriptions, cutoffs), output_folder
    )

    def aggregate_batch(usage: DataFrame) -> DataFrame:
        return features.usage_sums(
            snapshots.usage_at_snapshot(
                usage, prune_lookup(owners, "subscription_id", usage)
            )
        )

    stream = table_stream(spark, data_folder, FEATURE_USAGE, pace)
    return start_aggregate_stream(
        stream,
        aggregate_batch,
        features.add_up_usage,
        output_folder,
        ["account_id"],
        pace,
    )


def daily_feature_usage(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain daily totals per product feature. Late rows update the total for their event date."""
    totals = adoption.daily_feature_usage(
        table_stream(spark, data_folder, FEATURE_USAGE, pace)
    )
    return start_upsert_stream(
        totals, output_folder, ["usage_day", "feature_name"], pace
    )


def support_load(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain monthly tickets per unit of usage for each known account, from the ticket and usage streams."""
    owners = snapshot_lookup(
        snapshots.subscription_owners(
            read_table(spark, data_folder, SUBSCRIPTIONS.name)
        ),
        output_folder,
    )
    tickets, usage = (
        table_stream(spark, data_folder, spec, pace)
        for spec in (SUPPORT_TICKETS, FEATURE_USAGE)
    )

    def aggregate_batch(events: DataFrame) -> DataFrame:
        return support.monthly_sums(
            events, prune_lookup(owners, "subscription_id", events)
        )

    stream = support.union_tickets_and_usage(tickets, usage)
    keys = ["account_id", "month_start"]
    accounts = read_table(spark, data_folder, ACCOUNTS.name)
    return start_aggregate_stream(
        stream,
        aggregate_batch,
        support.monthly_support_load,
        output_folder,
        keys,
        pace,
        accounts,
    )


def churn_dates(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain each known account's earliest churn signals as churn events and ended subscriptions arrive."""
    signals = snapshots.first_churn_signals(
        table_stream(spark, data_folder, SUBSCRIPTIONS, pace),
        table_stream(spark, data_folder, CHURN_EVENTS, pace),
    )
    return start_upsert_stream(
        signals,
        output_folder,
        ["account_id"],
        pace,
        read_table(spark, data_folder, ACCOUNTS.name),
    )


def activity_spells(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    pace: StreamOptions = StreamOptions(),
    max_gap_days: int = spells.MAX_GAP_DAYS,
) -> StreamJob:
    """Sessionize each subscription's usage into activity spells. A late row that bridges a gap merges two spells."""
    stream = table_stream(spark, data_folder, FEATURE_USAGE, pace)
    usage = stream.select("subscription_id", "usage_date", "usage_count")
    build_spells = partial(spells.spells_of, max_gap_days=max_gap_days)
    job = start_rebuild_stream(
        usage,
        spells.active_days,
        build_spells,
        spells.days_of,
        output_folder,
        "subscription_id",
        pace,
    )
    return StreamJob(job.queries, lambda: job.read().drop("days"))
