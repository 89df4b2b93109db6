"""Metrics for how well scores rank churned accounts above retained ones.

Spark's evaluator bins the scores, handles one group at a time, and interpolates the area under the
precision-recall curve. These metrics are exact unless noted, and treat tied scores as a single threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, try_divide

from keepsight.core.ordering import with_running_totals, with_positions
from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.evaluation.cases import class_counts
from keepsight.functions.arithmetic import ratio_or_zero, sum_preceding, integer_divide


def _as_double(name: str) -> Column:
    """Cast a column to double, since products of counts overflow a bigint at a few billion cases."""
    return col(name).cast("double")


def _pair_count() -> Column:
    return F.sum(_as_double("positives")) * F.sum("negatives")


def _mean_over_positives(value: Column) -> Column:
    return ratio_or_zero(F.sum(col("positives") * value), F.sum("positives"))


def _precision(extra_positives: Column | int, extra_negatives: Column | int) -> Column:
    """Compute precision over all higher-scoring cases plus the given counts from the current score or bin."""
    true_positives = col("positives_before") + extra_positives
    return try_divide(
        true_positives, true_positives + col("negatives_before") + extra_negatives
    )


def _ranking_aggregates() -> list[Column]:
    """Return the ranking metric aggregates. Input rows need running class counts of higher-scoring cases."""
    concordant_pairs = F.sum(
        _as_double("negatives") * (col("positives_before") + col("positives") / 2)
    )
    return [
        F.sum("positives").alias("positive_count"),
        F.sum("negatives").alias("negative_count"),
        try_divide(concordant_pairs, _pair_count()).alias("roc_auc"),
        _mean_over_positives(_precision(col("positives"), col("negatives"))).alias(
            "average_precision"
        ),
    ]


def compute_ranking_metrics(
    cases_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, `roc_auc` (null if only one class is present) and `average_precision` per group."""
    score_counts_df = cases_df.groupBy(*group_cols, "score").agg(*class_counts())
    cumulative_df = with_running_totals(
        score_counts_df, group_cols, [desc("score")], ["positives", "negatives"]
    )
    return cumulative_df.groupBy(*group_cols).agg(*_ranking_aggregates())


def compute_approx_ranking_metrics(
    cases_df: DataFrame,
    group_cols: Sequence[str],
    bin_count: int = 8192,
    roc_auc_error: float = 0.002,
    average_precision_error: float = 0.01,
) -> DataFrame:
    """Approximate `compute_ranking_metrics` from a score histogram, within the given error tolerances.

    Binning loses only the order within each bin, so the histogram gives a worst-case error bound.
    Groups whose bound exceeds either tolerance fall back to the exact computation.
    """
    histogram_df = cases_df.groupBy(
        *group_cols, floor(col("score") * bin_count).alias("bin")
    ).agg(
        *class_counts(), (F.min("score") < F.max("score")).cast("int").alias("is_mixed")
    )
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("bin"))
    cumulative_df = histogram_df.withColumns(
        {
            f"{name}_before": sum_preceding(name, descending_window)
            for name in ("positives", "negatives")
        }
    )

    is_mixed = col("is_mixed")
    ambiguous_pairs = F.sum(is_mixed * _as_double("positives") * col("negatives"))
    precision_range = is_mixed * (
        _precision(col("positives"), 0) - _precision(1, col("negatives"))
    )
    is_within_tolerance = (
        ratio_or_zero(ambiguous_pairs / 2, _pair_count()) <= roc_auc_error
    ) & (_mean_over_positives(precision_range) <= average_precision_error)
    estimates_df = materialize(
        cumulative_df.groupBy(*group_cols).agg(
            *_ranking_aggregates(), is_within_tolerance.alias("is_close")
        )
    )
    within_tolerance_df = estimates_df.filter("is_close").drop("is_close")
    fallback_df = estimates_df.filter("NOT is_close")
    if fallback_df.isEmpty():
        return within_tolerance_df
    return within_tolerance_df.union(
        compute_ranking_metrics(
            lookup_join(cases_df, fallback_df, *group_cols, how="semi"), group_cols
        )
    )


def build_gains_table(
    cases_df: DataFrame, group_cols: Sequence[str], tie_break: str
) -> DataFrame:
    """Compute cumulative recall and lift per decile, highest scores first. The `tie_break` column must be unique."""
    ranked_df = with_positions(
        cases_df.select(*group_cols, "score", "label", tie_break),
        group_cols,
        [desc("score"), tie_break],
    )
    decile = (1 + integer_divide(col("position") * 10, "group_size")).cast("int")
    deciles_df = ranked_df.groupBy(*group_cols, decile.alias("decile")).agg(
        count("*").alias("case_count"),
        F.sum("label").alias("positive_count"),
        avg("score").alias("mean_score"),
        avg("label").alias("churn_rate"),
    )
    group_window = Window.partitionBy(*group_cols)
    total_positives = F.sum("positive_count").over(group_window)
    return deciles_df.withColumns(
        {
            "cumulative_recall": try_divide(
                F.sum("positive_count").over(group_window.orderBy("decile")),
                total_positives,
            ),
            "lift": try_divide(
                "churn_rate", total_positives / F.sum("case_count").over(group_window)
            ),
        }
    )
