"""Daily model health metrics computed from the score log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from keepsight.core.skew import lookup_join
from keepsight.evaluation.cases import is_valid_score
from keepsight.evaluation.decisions import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    confusion_counts,
    classification_metrics,
)

MODEL_AND_DAY = ("model_name", "score_day")


def aggregate_daily_scores(
    score_log_df: DataFrame, labels_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Join any subset of the score log to account labels and compute partial aggregates per model and day."""
    usable_score = when(is_valid_score() & isnotnull("label"), col("score"))
    return (
        lookup_join(score_log_df, labels_df, "account_id", how="left")
        .withColumns(
            {"score": usable_score, "score_day": col("scored_at").cast("date")}
        )
        .groupBy(*MODEL_AND_DAY)
        .agg(
            count("*").alias("logged_rows"),
            count("score").alias("usable_rows"),
            F.sum("score").alias("score_sum"),
            *confusion_counts(threshold),
        )
    )


def daily_score_health(sums: DataFrame) -> DataFrame:
    """Report volume, unusable rows (invalid score or unknown account) and prediction quality per model and day.

    `sums` holds partial aggregates from `aggregate_daily_scores` and may be a streaming DataFrame.
    """
    health_df = sums.groupBy(*MODEL_AND_DAY).agg(
        F.sum("logged_rows").alias("logged_rows"),
        (F.sum("logged_rows") - F.sum("usable_rows")).alias("unusable_rows"),
        try_divide(F.sum("score_sum"), F.sum("usable_rows")).alias("mean_score"),
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
    )
    return health_df.withColumn("f1", classification_metrics()["f1"])
