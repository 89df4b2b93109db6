"""Evaluate and compare models. Each evaluation row holds the threshold, confusion matrix counts and six metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from keepsight.core.reshape import unpivot_segments
from keepsight.core.runtime import materialize
from keepsight.evaluation import decisions
from keepsight.evaluation.cases import MODEL_AND_SPLIT
from keepsight.evaluation.decisions import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    THRESHOLD_GRID,
)
from keepsight.evaluation.ranking import compute_ranking_metrics

METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc", "average_precision")
HELD_OUT_SPLITS = ("validation", "test")


def _records(
    threshold_metrics_df: DataFrame, cases_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each group's ranking metrics to its threshold metrics. The struct join key makes the join null-safe."""
    join_key = struct(*group_cols).alias("_group")
    ranking_metrics_df = compute_ranking_metrics(cases_df, group_cols).select(
        join_key, "roc_auc", "average_precision"
    )
    return (
        threshold_metrics_df.select("*", join_key)
        .join(ranking_metrics_df, "_group")
        .select(*group_cols, "threshold", *CONFUSION_CELLS, *METRIC_NAMES)
    )


def evaluate(
    cases_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute all metrics for each group at a fixed threshold."""
    cases_df = materialize(cases_df.select(*group_cols, "score", "label"))
    return _records(
        decisions.compute_threshold_metrics(cases_df, group_cols, threshold),
        cases_df,
        group_cols,
    )


def tune_thresholds(
    cases_df: DataFrame, grid: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Return each model's best threshold on the validation split, with its F1 score."""
    sweep_df = decisions.threshold_sweep(
        cases_df.filter("split_name = 'validation'"), ["model_name"], grid
    )
    return decisions.select_best_thresholds(sweep_df, ["model_name"])


def held_out(cases_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialise the validation and test cases for metrics that read them more than once."""
    held_out_df = cases_df.filter(col("split_name").isin(*HELD_OUT_SPLITS))
    return materialize(
        held_out_df.select(*MODEL_AND_SPLIT, "score", "label", *extra_cols)
    )


def _evaluate_tuned(
    cases_df: DataFrame,
    group_cols: Sequence[str],
    tuning_df: DataFrame,
    grid: Sequence[float],
) -> DataFrame:
    """Evaluate at each model's tuned threshold. Filtering a sweep avoids joining cases on low-cardinality `model_name`."""
    sweep_df = decisions.threshold_sweep(cases_df, group_cols, grid)
    threshold_metrics_df = sweep_df.join(
        tune_thresholds(tuning_df, grid), ["model_name", "threshold"], "semi"
    )
    return _records(threshold_metrics_df, cases_df, group_cols)


def compare_models(
    cases_df: DataFrame, grid: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Compute each model's validation and test metrics at the threshold tuned on its validation split."""
    cases_df = held_out(cases_df)
    return _evaluate_tuned(cases_df, MODEL_AND_SPLIT, cases_df, grid)


def filter_test_split(df: DataFrame) -> DataFrame:
    """Filter to the test split, which is never used for training or threshold tuning."""
    return df.filter("split_name = 'test'")


def metrics_by_segment(
    cases_df: DataFrame,
    segment_cols: Sequence[str],
    grid: Sequence[float] = THRESHOLD_GRID,
) -> DataFrame:
    """Compute test metrics per model and segment value, using the model's tuned threshold for all segments."""
    cases_df = held_out(cases_df, *segment_cols)
    segmented_df = unpivot_segments(
        filter_test_split(cases_df), segment_cols, ["model_name", "score", "label"]
    )
    return _evaluate_tuned(
        segmented_df, ["model_name", "segment_column", "segment_value"], cases_df, grid
    )
