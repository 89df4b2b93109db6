"""Queries for account snapshot dates and point-in-time views of the source tables."""

from pyspark.sql import DataFrame, SparkSession

from keepsight.operators import quality, snapshots
from keepsight.sources.schemas import (
    ACCOUNTS,
    CHURN_EVENTS,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
)
from keepsight.sources.tables import read_selected_tables, read_tables, read_typed


def observation_end(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the start of the last day in the data, used as the snapshot date for retained accounts."""
    return snapshots.observation_end_frame(read_tables(spark, data_folder))


def first_churn_event(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the earliest dated churn event per account ID, including IDs missing from the accounts table."""
    return snapshots.first_churn_events(read_typed(spark, data_folder, CHURN_EVENTS))


def first_subscription_churn(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the earliest end date of a cancelled subscription per account ID, including unknown IDs."""
    return snapshots.first_subscription_churns(
        read_typed(spark, data_folder, SUBSCRIPTIONS)
    )


def churn_dates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each account's first churn event date, first subscription churn date and the earlier of the two."""
    account_dates = snapshots.churn_dates(
        *read_selected_tables(spark, data_folder, ACCOUNTS, SUBSCRIPTIONS, CHURN_EVENTS)
    )
    return account_dates.drop("signup_date")


def account_snapshots(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each account's snapshot date, activity cutoff and age."""
    return snapshots.account_snapshots(read_tables(spark, data_folder))


def subscriptions_at_snapshot(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the subscriptions started as of each account's snapshot date."""
    tables = read_tables(spark, data_folder)
    subscriptions = snapshots.subscriptions_at_snapshot(
        tables.subscriptions, snapshots.account_snapshots(tables)
    )
    return subscriptions.select(*SUBSCRIPTIONS.columns, "snapshot_date")


def tickets_at_snapshot(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the tickets submitted or closed as of each account's snapshot date."""
    tables = read_tables(spark, data_folder)
    return snapshots.tickets_at_snapshot(
        tables.support_tickets, snapshots.account_snapshots(tables)
    ).select(
        "ticket_id",
        "account_id",
        "submitted_at",
        "closed_at",
        "snapshot_date",
        "submitted_before",
        "closed_before",
    )


def usage_at_snapshot(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return usage as of each account's snapshot date, repeated for each matching subscription row."""
    usage = snapshots.usage_before_churn(read_tables(spark, data_folder))
    return snapshots.explode_copies(usage).select(*FEATURE_USAGE.columns, "account_id")


def cutoff_exclusion_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the rows included in feature computation and the rows excluded for each reason."""
    return quality.cutoff_exclusion_audit(read_tables(spark, data_folder))


def churn_label_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return accounts whose churn label conflicts with their cancellations or later usage."""
    tables = read_selected_tables(
        spark, data_folder, ACCOUNTS, SUBSCRIPTIONS, CHURN_EVENTS, FEATURE_USAGE
    )
    return quality.churn_label_audit(*tables)
