"""End-to-end batch jobs for training, backtesting and scoring."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keepsight.core import files
from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import (
    parallel_map,
    materialize,
    repartition_for_heavy_tasks,
)
from keepsight.modeling.bundles import (
    ModelBundle,
    bundle_path,
    load_bundles,
    save_bundles,
)
from keepsight.modeling.fitting import default_classifiers
from keepsight.modeling.importance import feature_importances
from keepsight.modeling.splitting import KEY, SPLIT_NAMES, SplitPlan, to_labelled
from keepsight.modeling.training import TrainingRun, train_and_evaluate
from keepsight.operators.history import HORIZON_DAYS, features_at_fixed_cutoff
from keepsight.plans.feature_tables import build_feature_table, split_accounts
from keepsight.plans.report_files import write_importance_report, write_metrics_report
from keepsight.sources.tables import read_tables, replace_table

# Training artifact paths, relative to the output folder.
FEATURE_TABLE = "account_features.parquet"
MODELS_FOLDER = "models"
METRICS_REPORT = "model_metrics.json"
IMPORTANCE_REPORT = "feature_importance.csv"


def train_models(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    classifiers: Mapping[str, Estimator] | None = None,
    plan: SplitPlan = SplitPlan(),
) -> TrainingRun:
    """Train from raw tables and write the feature table, model bundles, and metrics and importance reports."""
    classifiers = classifiers or default_classifiers(plan.seed)
    models_folder = f"{output_folder}/{MODELS_FOLDER}"
    if len({bundle_path(models_folder, name) for name in classifiers}) < len(
        classifiers
    ):
        raise ValueError("Model names must differ in more than case and punctuation.")
    features = build_feature_table(
        spark, data_folder, f"{output_folder}/{FEATURE_TABLE}"
    )
    run = train_and_evaluate(split_accounts(features, plan), classifiers)

    save_bundles(spark, run.bundles.values(), models_folder)
    write_metrics_report(
        spark, run.documents, f"{output_folder}/{METRICS_REPORT}", plan
    )
    importances = feature_importances(
        spark, {name: bundle.model for name, bundle in run.bundles.items()}
    )
    write_importance_report(importances, f"{output_folder}/{IMPORTANCE_REPORT}")
    return run


def score_accounts(
    spark: SparkSession, models_folder: str, features_path: str, output_path: str
) -> DataFrame:
    """Score a stored feature table with every saved bundle, write the scores, and return them.

    The label is optional. If present, it is included in the output for later evaluation.
    """
    features = spark.read.parquet(
        files.require_path(spark, features_path, "Feature table")
    )
    input_df = repartition_for_heavy_tasks(
        to_labelled(features) if "churn_flag" in features.columns else features, KEY
    )
    label_columns = ["label"] if "label" in input_df.columns else []

    def score_with_bundle(bundle: ModelBundle) -> DataFrame:
        scored_df = bundle.score(input_df, [KEY, *label_columns]).withColumn(
            "model_name", lit(bundle.name)
        )
        return scored_df.select(
            KEY, "model_name", *label_columns, "score", "threshold", "prediction"
        )

    return replace_table(
        union_by_name(map(score_with_bundle, load_bundles(spark, models_folder))),
        output_path,
    )


def backtest(
    spark: SparkSession,
    data_folder: str,
    cutoffs: Sequence[date],
    horizon_days: int = HORIZON_DAYS,
    classifiers: Mapping[str, Estimator] | None = None,
) -> TrainingRun:
    """Train, tune and test on customer snapshots at three successive cutoffs to measure out-of-time performance."""
    gap_days = [(later - earlier).days for earlier, later in pairwise(cutoffs)]
    if len(cutoffs) != len(SPLIT_NAMES) or min(gap_days) < horizon_days:
        raise ValueError(
            "A backtest needs three cutoffs, each at least the horizon after the one before."
        )
    tables = read_tables(spark, data_folder)

    def build_split(split: tuple[str, date]) -> DataFrame:
        name, cutoff = split
        return materialize(
            features_at_fixed_cutoff(tables, cutoff, horizon_days)
        ).withColumn("split_name", lit(name))

    split_df = union_by_name(
        parallel_map(spark, build_split, zip(SPLIT_NAMES, cutoffs, strict=True))
    )
    return train_and_evaluate(split_df, classifiers)
