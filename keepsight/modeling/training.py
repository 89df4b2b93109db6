"""The training protocol: tune on validation, refit on train plus validation, and evaluate once on test."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import (
    parallel_map,
    materialize,
    run_in_parallel,
    tuned_for_wide_rows,
)
from keepsight.evaluation.cases import MODEL_AND_SPLIT
from keepsight.evaluation.comparison import METRIC_NAMES, compare_models
from keepsight.evaluation.decisions import CONFUSION_CELLS, THRESHOLD_GRID
from keepsight.evaluation.documents import Document, build_model_documents
from keepsight.modeling.bundles import ModelBundle
from keepsight.modeling.fitting import FittingSet, score, default_classifiers
from keepsight.modeling.splitting import in_refit


@dataclass(frozen=True)
class TrainingRun:
    """The refitted models by name, and their held-out metrics as a table and as documents."""

    bundles: dict[str, ModelBundle]
    metrics: DataFrame
    documents: dict[str, Document]


def _fit_and_score(
    rows: DataFrame,
    classifiers: Mapping[str, Estimator],
    train_filter: Column,
    eval_split: str,
) -> list[tuple[PipelineModel, DataFrame]]:
    fitting_set = FittingSet.of(rows.filter(train_filter))
    holdout_df = rows.filter(col("split_name") == eval_split)

    def fit_and_score_model(name: str) -> tuple[PipelineModel, DataFrame]:
        model = fitting_set.fit(classifiers[name])
        with tuned_for_wide_rows(rows.sparkSession):
            scored = materialize(score(model, holdout_df, ["split_name", "label"]))
        return model, scored.withColumn("model_name", lit(name))

    return parallel_map(rows.sparkSession, fit_and_score_model, classifiers)


def train_and_evaluate(
    rows: DataFrame,
    classifiers: Mapping[str, Estimator] | None = None,
    grid: Sequence[float] = THRESHOLD_GRID,
) -> TrainingRun:
    """Train and evaluate each classifier on a materialized table of labelled rows with a `split_name`.

    A fit on the train split provides the threshold and validation metrics. The final model is refitted
    on train plus validation, including preprocessing and class weights, and tested at the same
    threshold. The fits are independent, so they run in parallel.
    """
    classifiers = classifiers or default_classifiers()
    tuning_fits, refits = run_in_parallel(
        rows.sparkSession,
        lambda: _fit_and_score(
            rows, classifiers, col("split_name") == "train", "validation"
        ),
        lambda: _fit_and_score(rows, classifiers, in_refit(), "test"),
    )
    comparison = compare_models(
        union_by_name(scored for _, scored in tuning_fits + refits), grid
    )
    count_exprs = ("tn + fp + fn + tp AS row_count", "fn + tp AS positive_count")
    metrics = materialize(
        comparison.selectExpr(
            *MODEL_AND_SPLIT, *count_exprs, "threshold", *CONFUSION_CELLS, *METRIC_NAMES
        )
    )
    documents = build_model_documents(metrics)
    if not documents:
        raise ValueError(
            "The validation split is empty, so no threshold can be chosen."
        )
    models = zip(classifiers, (model for model, _ in refits), strict=True)
    bundles = {
        name: ModelBundle(name, model, **documents[name]) for name, model in models
    }
    return TrainingRun(bundles, metrics, documents)
