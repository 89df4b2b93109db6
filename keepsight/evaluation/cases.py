"""Build evaluation cases, the input to all metrics. A case pairs a churn `score` in [0, 1] with its true 0/1 `label`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from keepsight.core.skew import lookup_join

MODEL_AND_SPLIT = ("model_name", "split_name")


def is_valid_score() -> Column:
    """Check that `score` is in [0, 1]. NaN fails the check because Spark orders it above every number."""
    return col("score").between(0.0, 1.0)


def get_account_labels(
    accounts_df: DataFrame, account_columns: Sequence[str] = ()
) -> DataFrame:
    """Select `account_id`, the 0/1 `label` and any extra `account_columns` from the typed accounts."""
    return accounts_df.select(
        "account_id", col("churn_flag").cast("int").alias("label"), *account_columns
    )


def get_labeled_scores(
    score_log_df: DataFrame, accounts_df: DataFrame, account_columns: Sequence[str] = ()
) -> DataFrame:
    """Join valid logged scores to account labels, dropping unknown accounts. Scores are not deduplicated."""
    return lookup_join(
        score_log_df.filter(is_valid_score()),
        get_account_labels(accounts_df, account_columns),
        "account_id",
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions that count `positives` and `negatives`."""
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]
