"""Binary classification metrics. A score at or above the threshold predicts churn."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from keepsight.evaluation.cases import class_counts
from keepsight.functions.arithmetic import ratio_or_zero, sum_or_zero

DEFAULT_THRESHOLD = 0.5
THRESHOLD_GRID = tuple(percent / 100 for percent in range(5, 96))
SELECTION_METRIC = "f1"

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(threshold: float) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts, excluding rows with a null score or label."""
    prediction = (col("score") >= threshold).cast("int")
    return [
        count_if((col("label") == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    predicted_count = col(tp_col) + col(fp_col)
    actual_count = col(tp_col) + col(fn_col)
    return {
        "precision": ratio_or_zero(tp_col, predicted_count),
        "recall": ratio_or_zero(tp_col, actual_count),
        "f1": ratio_or_zero(2 * col(tp_col), predicted_count + actual_count),
    }


def classification_metrics() -> dict[str, Column]:
    """Derive accuracy, precision, recall and F1 from the confusion matrix counts. A zero denominator yields 0."""
    accuracy = ratio_or_zero(expr("tp + tn"), expr("tn + fp + fn + tp"))
    return {"accuracy": accuracy, **_class_metrics("tp", "fp", "fn")}


def compute_threshold_metrics(
    cases_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the threshold, confusion matrix counts and classification metrics for each group."""
    counts_df = cases_df.groupBy(*group_cols).agg(
        lit(threshold).alias("threshold"), *confusion_counts(threshold)
    )
    return counts_df.withColumns(classification_metrics())


def confusion_matrix(
    metrics_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row's confusion matrix counts into four rows, keyed by actual and predicted label."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return metrics_df.select(
        *group_cols,
        expr(f"stack(4, {stack_args}) AS (actual_label, predicted_label, case_count)"),
    )


def classification_report(
    metrics_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Expand each metrics row into per-class metrics and support, plus macro and weighted averages."""
    retained_metrics = _class_metrics("tn", "fn", "fp")
    churned_metrics = _class_metrics("tp", "fp", "fn")
    negatives = expr("tn + fp")
    positives = expr("fn + tp")
    total = negatives + positives
    macro_avg = {
        name: (retained_metrics[name] + churned_metrics[name]) / 2
        for name in churned_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            retained_metrics[name] * negatives + churned_metrics[name] * positives,
            total,
        )
        for name in churned_metrics
    }
    report_rows = [
        struct(
            lit(row_name).alias("report_row"),
            *(metric.alias(name) for name, metric in row_metrics.items()),
            support.alias("support"),
        )
        for row_name, row_metrics, support in (
            ("0", retained_metrics, negatives),
            ("1", churned_metrics, positives),
            ("macro avg", macro_avg, total),
            ("weighted avg", weighted_avg, total),
        )
    ]
    return metrics_df.select(*group_cols, inline(array(*report_rows)), "accuracy")


def threshold_sweep(
    cases_df: DataFrame,
    group_cols: Sequence[str] = (),
    grid: Sequence[float] = THRESHOLD_GRID,
) -> DataFrame:
    """Return the `compute_threshold_metrics` result for every threshold in `grid`, with its `grid_position`.

    Cases are aggregated once into buckets between adjacent thresholds, so only the counts are exploded over the grid.
    """
    edges = sorted(set(grid))
    bucketizer = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol="score", outputCol="edges_passed"
    )
    by_bucket = bucketizer.transform(cases_df).groupBy(*group_cols, "edges_passed")
    counts_df = by_bucket.agg(F.min("score").alias("score"), *class_counts())
    thresholds = expr(
        f"posexplode(array({', '.join(f'{float(value)!r}D' for value in grid)}))"
    )
    prediction = (col("score") >= col("threshold")).cast("int")
    confusion_aggs = [
        sum_or_zero(
            when(prediction == predicted, col("positives" if actual else "negatives"))
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    exploded_df = counts_df.select("*", thresholds.alias("grid_position", "threshold"))
    return (
        exploded_df.groupBy(*group_cols, "grid_position", "threshold")
        .agg(*confusion_aggs)
        .withColumns(classification_metrics())
    )


def select_best_thresholds(
    sweep_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the `threshold` with the highest `f1` for each group, breaking ties by lowest grid position."""
    sort_key = struct(SELECTION_METRIC, -col("grid_position"))
    return sweep_df.groupBy(*group_cols).agg(
        max_by("threshold", sort_key).alias("threshold"),
        F.max(SELECTION_METRIC).alias(SELECTION_METRIC),
    )
