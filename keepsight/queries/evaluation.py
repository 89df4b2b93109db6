"""Queries that evaluate the models in `score_log` against the account labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keepsight.core.runtime import new_scratch_path
from keepsight.evaluation import bootstrap, comparison, decisions, ranking
from keepsight.evaluation.cases import MODEL_AND_SPLIT, get_labeled_scores
from keepsight.evaluation.decisions import CONFUSION_CELLS
from keepsight.evaluation.documents import build_model_documents
from keepsight.operators.segments import REPORT_SEGMENTS
from keepsight.plans.models import METRICS_REPORT
from keepsight.plans.report_files import read_metrics_report, write_metrics_report
from keepsight.sources.schemas import ACCOUNTS, SCORE_LOG
from keepsight.sources.tables import read_table, read_typed


def _load_cases(
    spark: SparkSession, data_folder: str, account_columns: Sequence[str] = ()
) -> DataFrame:
    score_log = read_table(spark, data_folder, SCORE_LOG)
    return get_labeled_scores(
        score_log, read_typed(spark, data_folder, ACCOUNTS), account_columns
    )


def threshold_sweep(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute confusion matrix counts and F1 at 91 thresholds for each model and split."""
    sweep = decisions.threshold_sweep(_load_cases(spark, data_folder), MODEL_AND_SPLIT)
    threshold_pct = F.round(col("threshold") * 100).cast("int").alias("threshold_pct")
    return sweep.select(
        *MODEL_AND_SPLIT, threshold_pct, "threshold", *CONFUSION_CELLS, "f1"
    )


def best_threshold(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the threshold that maximizes validation F1 for each model."""
    return comparison.tune_thresholds(_load_cases(spark, data_folder))


def threshold_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 at threshold 0.5 for each model and split in a single pass."""
    return decisions.compute_threshold_metrics(
        _load_cases(spark, data_folder), MODEL_AND_SPLIT
    )


def confusion_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the confusion matrix at threshold 0.5 for each model and split."""
    return decisions.confusion_matrix(
        threshold_metrics(spark, data_folder), MODEL_AND_SPLIT
    )


def classification_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, for each model and split."""
    return decisions.classification_report(
        threshold_metrics(spark, data_folder), MODEL_AND_SPLIT
    )


def roc_auc(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each model and split."""
    return ranking.compute_ranking_metrics(
        _load_cases(spark, data_folder), MODEL_AND_SPLIT
    ).drop("average_precision")


def average_precision(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the exact step-wise area under the precision-recall curve for each model and split."""
    return ranking.compute_ranking_metrics(
        _load_cases(spark, data_folder), MODEL_AND_SPLIT
    ).selectExpr(
        *MODEL_AND_SPLIT,
        "positive_count + negative_count AS case_count",
        "positive_count",
        "average_precision",
    )


def approx_ranking_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Approximate ROC AUC within 0.002 and average precision within 0.01, without sorting the score log."""
    return ranking.compute_approx_ranking_metrics(
        _load_cases(spark, data_folder), MODEL_AND_SPLIT
    )


def evaluate_classifier(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute all evaluation metrics at threshold 0.5 for each model and split."""
    return comparison.evaluate(_load_cases(spark, data_folder), MODEL_AND_SPLIT)


def model_comparison(
    spark: SparkSession, data_folder: str, test_only: bool = False
) -> DataFrame:
    """Compare models at their tuned thresholds on the validation and test splits, or on the test split only."""
    metrics = comparison.compare_models(_load_cases(spark, data_folder)).drop(
        *CONFUSION_CELLS
    )
    return comparison.filter_test_split(metrics) if test_only else metrics


def metrics_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the JSON report of each model's threshold and metrics and return its flattened contents."""
    path = f"{new_scratch_path(spark, 'report')}/{METRICS_REPORT}"
    write_metrics_report(
        spark,
        build_model_documents(
            comparison.compare_models(_load_cases(spark, data_folder))
        ),
        path,
    )
    return read_metrics_report(spark, path)


def metrics_by_segment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each model's test metrics by industry and by plan tier."""
    return comparison.metrics_by_segment(
        _load_cases(spark, data_folder, REPORT_SEGMENTS), REPORT_SEGMENTS
    )


def score_gains_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build a cumulative gains table of churn captured by score decile for each model and split."""
    return ranking.build_gains_table(
        _load_cases(spark, data_folder), MODEL_AND_SPLIT, tie_break="score_id"
    )


def bootstrap_metric_intervals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's test F1 and ROC AUC."""
    return bootstrap.compute_bootstrap_intervals(
        _load_cases(spark, data_folder), case_id="score_id"
    )
