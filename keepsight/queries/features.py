"""Queries for the account feature table, its feature groups, and its point-in-time and incremental variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepsight.core.runtime import new_scratch_path
from keepsight.operators import features, history, snapshots
from keepsight.plans import feature_tables, refresh
from keepsight.queries import periods
from keepsight.sources.schemas import ARCHIVE
from keepsight.sources.tables import read_tables, table_path


def account_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build one row per account with revenue, usage and support features, excluding post-churn activity."""
    return feature_tables.build_feature_table(
        spark, data_folder, new_scratch_path(spark, "features")
    )


def account_features_from_exports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the feature table from the delivered CSV files only."""
    source = table_path(data_folder, ARCHIVE)
    return feature_tables.build_feature_table_from_exports(
        spark, source, new_scratch_path(spark, "features")
    )


def refresh_account_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the feature table from the stored tables, then refresh it incrementally with the delivered CSV files."""
    source = table_path(data_folder, ARCHIVE)
    return refresh.refresh_feature_table(
        spark, data_folder, source, new_scratch_path(spark, "feature-store")
    )


def subscription_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each account's revenue, seat and billing features as of its snapshot."""
    tables = read_tables(spark, data_folder)
    subscriptions = snapshots.subscriptions_at_snapshot(
        tables.subscriptions, snapshots.activity_cutoffs(tables)
    )
    return features.subscription_features(subscriptions)


def usage_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each account's usage volume, distinct product features used and errors as of its snapshot."""
    return features.usage_features(
        snapshots.usage_before_churn(read_tables(spark, data_folder))
    )


def _load_snapshot_tickets(spark: SparkSession, data_folder: str) -> DataFrame:
    tables = read_tables(spark, data_folder)
    return snapshots.tickets_at_snapshot(
        tables.support_tickets, snapshots.activity_cutoffs(tables)
    )


def support_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each account's support ticket volume and outcomes as of its snapshot."""
    return features.support_features(_load_snapshot_tickets(spark, data_folder))


def ticket_submission_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the count and priority distribution of tickets submitted as of each account's snapshot."""
    return features.ticket_submission_features(
        _load_snapshot_tickets(spark, data_folder)
    )


def ticket_resolution_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate the outcomes of tickets closed as of each account's snapshot."""
    return features.ticket_resolution_features(
        _load_snapshot_tickets(spark, data_folder)
    )


def derived_ratios(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each account's ticket, usage, error and revenue ratios, normalized by its age and size."""
    return features.account_features(read_tables(spark, data_folder)).select(
        "account_id", *features.derived_ratios()
    )


def features_at_fixed_cutoff(
    spark: SparkSession, data_folder: str, cutoff: date = periods.FORECAST_CUTOFF
) -> DataFrame:
    """Compute customer features as of a fixed cutoff, labelled by churn in the following 90 days."""
    return history.features_at_fixed_cutoff(read_tables(spark, data_folder), cutoff)


def monthly_feature_backfill(
    spark: SparkSession,
    data_folder: str,
    first: date = periods.FIRST_CUTOFF,
    last: date = periods.LAST_CUTOFF,
) -> DataFrame:
    """Backfill each customer's main point-in-time features as of the first of each month."""
    return feature_tables.backfill_monthly_features(
        spark, data_folder, new_scratch_path(spark, "history"), first, last
    )
