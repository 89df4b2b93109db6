"""Queries that profile the raw tables, the label and the features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from keepsight.core.reshape import columns_of_type
from keepsight.core.runtime import materialize, new_scratch_path, run_in_parallel
from keepsight.operators import history, profiling, segments
from keepsight.operators.features import account_features
from keepsight.plans import reports
from keepsight.plans.feature_tables import staged_features
from keepsight.queries import periods
from keepsight.sources.schemas import ACCOUNTS, FEATURE_USAGE
from keepsight.sources.tables import read_raw_tables, read_table, read_tables


def exploration_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the churn exploration report and return its metrics in long format."""
    sections = reports.write_exploration_report(
        spark, data_folder, new_scratch_path(spark, "report")
    )
    return reports.exploration_figures(sections)


def table_overview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the rows, columns and missing values in each raw table."""
    return profiling.table_overview(read_raw_tables(spark, data_folder)._asdict())


def table_preview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the first five rows of each raw table in sort order, as JSON."""
    return profiling.table_preview(read_raw_tables(spark, data_folder)._asdict())


def target_distribution(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count churned and retained accounts."""
    return segments.target_distribution(read_table(spark, data_folder, ACCOUNTS.name))


def churn_rate_by_segment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank industries and plan tiers by churn rate."""
    return segments.churn_rate_by_segment(read_table(spark, data_folder, ACCOUNTS.name))


def churn_rate_by_segment_mix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute churn rate for each combination of industry, country, referral source and plan tier, with subtotals."""
    return segments.churn_rate_by_segment_mix(
        read_table(spark, data_folder, ACCOUNTS.name)
    )


def numeric_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric feature."""
    return profiling.numeric_summary(staged_features(spark, data_folder))


def approx_numeric_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize every numeric feature in one pass, with approximate quartiles."""
    return profiling.approx_numeric_summary(
        account_features(read_tables(spark, data_folder))
    )


def top_spread_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the twelve numeric features with the largest standard deviation."""
    return profiling.top_spread_features(numeric_summary(spark, data_folder))


def cohort_means(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the mean of each numeric and boolean feature for the retained and churned cohorts."""
    return profiling.cohort_means(account_features(read_tables(spark, data_folder)))


def feature_leakage_audit(
    spark: SparkSession, data_folder: str, cutoff: date = periods.FORECAST_CUTOFF
) -> DataFrame:
    """Audit target leakage by comparing how well numeric and boolean features predict past vs. post-cutoff churn."""
    features, point_in_time_features = run_in_parallel(
        spark,
        lambda: staged_features(spark, data_folder),
        lambda: materialize(
            history.features_at_fixed_cutoff(read_tables(spark, data_folder), cutoff)
        ),
    )
    return profiling.leakage_audit(features, point_in_time_features)


def churn_rate_by_feature_band(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the churn rate by decile of each count-like (`LongType`) feature."""
    features = account_features(read_tables(spark, data_folder))
    return profiling.churn_rate_by_band(
        features, columns_of_type(features.drop("account_id"), LongType)
    )


def category_share(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each product feature's share of the usage rows per subscription."""
    usage = read_table(spark, data_folder, FEATURE_USAGE.name)
    return profiling.category_shares(usage, "subscription_id", "feature_name")
