"""Retention, adoption and revenue queries for customer success and finance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepsight.operators import adoption, retention, risk, snapshots, support
from keepsight.operators.features import account_features
from keepsight.queries import periods
from keepsight.sources.schemas import (
    ACCOUNTS,
    CHURN_EVENTS,
    FEATURE_USAGE,
    SCORE_LOG,
    SUBSCRIPTIONS,
)
from keepsight.sources.tables import read_selected_tables, read_table, read_tables


def outreach_list(
    spark: SparkSession, data_folder: str, model_name: str = "usage_net"
) -> DataFrame:
    """Return the 50 highest-risk current accounts per plan tier, with their risk signals."""
    return risk.outreach_list(
        read_tables(spark, data_folder),
        read_table(spark, data_folder, SCORE_LOG),
        model_name,
    )


def revenue_at_risk(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the expected loss of annual revenue from open subscriptions, by model and industry."""
    score_log = read_table(spark, data_folder, SCORE_LOG)
    return risk.revenue_at_risk(
        score_log, *read_selected_tables(spark, data_folder, ACCOUNTS, SUBSCRIPTIONS)
    )


def falling_adoption_accounts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return accounts whose usage declined by at least 50% in the 30 days before their cutoff."""
    return adoption.falling_adoption_accounts(read_tables(spark, data_folder))


def support_friction_accounts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top decile of accounts in each plan tier by support tickets per unit of usage."""
    return support.support_friction_accounts(
        account_features(read_tables(spark, data_folder))
    )


def feature_adoption_by_churn(spark: SparkSession, data_folder: str) -> DataFrame:
    """How widely churned and retained accounts used each product feature, and how often it failed."""
    return adoption.feature_adoption_by_churn(read_tables(spark, data_folder))


def approx_active_accounts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return approximate monthly and cumulative distinct account counts per product feature."""
    return adoption.approx_active_accounts(
        *read_selected_tables(spark, data_folder, FEATURE_USAGE, SUBSCRIPTIONS)
    )


def signup_cohort_retention(
    spark: SparkSession, data_folder: str, last: date = periods.LAST_MONTH
) -> DataFrame:
    """Return each monthly signup cohort's retention rate at the end of each subsequent month."""
    lifetimes = snapshots.with_left_at(
        *read_selected_tables(spark, data_folder, ACCOUNTS, SUBSCRIPTIONS, CHURN_EVENTS)
    )
    return retention.signup_cohort_retention(lifetimes, last)


def monthly_revenue_movement(
    spark: SparkSession,
    data_folder: str,
    first: date = periods.FIRST_MONTH,
    last: date = periods.LAST_MONTH,
) -> DataFrame:
    """Break down the monthly change in recurring revenue into new business, expansion, contraction and churn."""
    subscriptions, accounts = read_selected_tables(
        spark, data_folder, SUBSCRIPTIONS, ACCOUNTS
    )
    return retention.monthly_revenue_movement(subscriptions, accounts, first, last)


def churn_reasons_and_refunds(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate churn events by month and reason, with refunds and the number of accounts that actually churned."""
    return retention.churn_reasons_and_refunds(
        *read_selected_tables(spark, data_folder, CHURN_EVENTS, ACCOUNTS)
    )
