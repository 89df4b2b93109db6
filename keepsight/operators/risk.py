"""Outreach lists and revenue at risk, derived from logged churn scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    max_by,
    row_number,
    struct,
    when,
)

from keepsight.core.runtime import materialize, run_in_parallel
from keepsight.evaluation.cases import is_valid_score
from keepsight.evaluation.decisions import DEFAULT_THRESHOLD
from keepsight.functions.arithmetic import sum_or_zero
from keepsight.operators import snapshots
from keepsight.operators.features import account_features
from keepsight.sources.tables import Tables

OUTREACH_SIGNALS = (
    "account_name",
    "total_arr",
    "usage_per_day",
    "unique_features_used",
    "tickets_per_usage",
)


def current_scores(score_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join retained accounts to their latest valid `score`, with one row per account and model that scored it."""
    latest_score = max_by("score", struct("scored_at", "score_id")).alias("score")
    scores = (
        score_log.filter(is_valid_score())
        .groupBy("model_name", "account_id")
        .agg(latest_score)
    )
    return accounts.filter("NOT churn_flag").join(scores, "account_id")


def outreach_list(
    tables: Tables, score_log: DataFrame, model_name: str, max_per_tier: int = 50
) -> DataFrame:
    """Return a model's highest-risk retained accounts in each plan tier, with their outreach signals.

    Accounts are selected first, so features are computed only for that subset.
    """
    scored = current_scores(
        score_log.filter(col("model_name") == model_name), tables.accounts
    )
    risk_window = Window.partitionBy("plan_tier").orderBy(desc("score"), "account_id")
    top_accounts = (
        scored.filter("plan_tier IS NOT NULL")
        .withColumn("risk_rank", row_number().over(risk_window))
        .filter(col("risk_rank") <= max_per_tier)
    )
    filtered_tables, last_day = run_in_parallel(
        score_log.sparkSession,
        lambda: snapshots.filter_to_accounts(tables, materialize(top_accounts)),
        lambda: snapshots.observation_end(tables),
    )
    features = account_features(filtered_tables, last_day)
    return features.select(
        "account_id", "plan_tier", "risk_rank", "score", *OUTREACH_SIGNALS
    )


def revenue_at_risk(
    score_log: DataFrame,
    accounts: DataFrame,
    subscriptions: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute open ARR, expected ARR loss and the ARR of flagged accounts per model and industry."""
    open_revenue = (
        subscriptions.filter("start_date IS NOT NULL AND end_date IS NULL")
        .groupBy("account_id")
        .agg(F.sum("arr_amount").alias("arr"))
    )
    accounts_with_industry = accounts.select(
        "account_id", "industry", "churn_flag"
    ).filter("industry IS NOT NULL")
    arr = col("arr")
    is_flagged = col("score") >= threshold
    return (
        current_scores(score_log, accounts_with_industry)
        .join(open_revenue, "account_id", "left")
        .groupBy("model_name", "industry")
        .agg(
            count("*").alias("account_count"),
            sum_or_zero(arr).alias("open_arr"),
            sum_or_zero(arr * col("score")).alias("expected_lost_arr"),
            count_if(is_flagged).alias("flagged_accounts"),
            sum_or_zero(when(is_flagged, arr)).alias("flagged_arr"),
        )
    )
