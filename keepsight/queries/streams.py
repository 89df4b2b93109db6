"""Queries that run a streaming job over all available input in the data folder and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from keepsight.core.runtime import new_scratch_path
from keepsight.modeling.bundles import bundle_path
from keepsight.modeling.fitting import LOGISTIC_REGRESSION
from keepsight.modeling.logistic import PenalisedLogisticRegression
from keepsight.plans import models
from keepsight.sources.schemas import ARCHIVE
from keepsight.sources.tables import table_path
from keepsight.streaming import activity, ingest, scores


def stream_export_ingest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest CSV deliveries as they arrive and report the rows loaded and rejected per file."""
    return ingest.export_ingest(
        spark, table_path(data_folder, ARCHIVE), new_scratch_path(spark, "stream")
    ).result()


def stream_usage_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Incrementally update each account's usage features from the usage stream."""
    return activity.usage_features(
        spark, data_folder, new_scratch_path(spark, "stream")
    ).result()


def stream_support_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute tickets per unit of usage by account and month from the ticket and usage streams."""
    return activity.support_load(
        spark, data_folder, new_scratch_path(spark, "stream")
    ).result()


def stream_churn_dates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each account's earliest churn date from the churn event and subscription streams."""
    return activity.churn_dates(
        spark, data_folder, new_scratch_path(spark, "stream")
    ).result()


def stream_daily_feature_usage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate the usage stream into daily usage and error totals per product feature."""
    return activity.daily_feature_usage(
        spark, data_folder, new_scratch_path(spark, "stream")
    ).result()


def stream_activity_spells(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sessionize the usage stream by subscription, allowing gaps of up to 30 days within a session."""
    return activity.activity_spells(
        spark, data_folder, new_scratch_path(spark, "stream")
    ).result()


def stream_score_monitor(spark: SparkSession, data_folder: str) -> DataFrame:
    """Track each model's daily volume, invalid rows, mean score and prediction quality from the score stream."""
    return scores.score_monitor(
        spark, data_folder, new_scratch_path(spark, "stream")
    ).result()


def stream_account_scoring(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train and save the logistic regression model, then use it to score accounts as they arrive."""
    folder = new_scratch_path(spark, "training")
    models.train_models(
        spark, data_folder, folder, {LOGISTIC_REGRESSION: PenalisedLogisticRegression()}
    )
    bundle = bundle_path(f"{folder}/{models.MODELS_FOLDER}", LOGISTIC_REGRESSION)
    job = scores.start_account_scoring(
        spark,
        data_folder,
        bundle,
        f"{folder}/{models.FEATURE_TABLE}",
        f"{folder}/scores",
    )
    return job.result()
