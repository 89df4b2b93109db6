"""Streaming jobs for churn scoring and score monitoring."""

from pyspark.sql import DataFrame, SparkSession

from keepsight.core import files
from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import materialize
from keepsight.core.skew import prune_lookup, filter_by_key
from keepsight.evaluation.cases import get_account_labels
from keepsight.evaluation.monitoring import (
    MODEL_AND_DAY,
    daily_score_health,
    aggregate_daily_scores,
)
from keepsight.modeling.bundles import ModelBundle
from keepsight.sources.schemas import ACCOUNTS, SCORE_LOG, SCORE_LOG_SCHEMA
from keepsight.sources.tables import read_typed, table_path
from keepsight.streaming.runner import (
    StreamOptions,
    StreamJob,
    start_aggregate_stream,
    output_table,
    parquet_stream,
    start,
    table_stream,
    heartbeat_stream,
)


def score_monitor(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain each model's daily volume, invalid row count, mean score and classification metrics."""
    labels = get_account_labels(read_typed(spark, data_folder, ACCOUNTS))

    def aggregate_batch(score_log: DataFrame) -> DataFrame:
        return aggregate_daily_scores(
            score_log, prune_lookup(labels, "account_id", score_log)
        )

    stream = parquet_stream(
        spark, table_path(data_folder, SCORE_LOG), SCORE_LOG_SCHEMA, pace
    )
    return start_aggregate_stream(
        stream, aggregate_batch, daily_score_health, output_folder, MODEL_AND_DAY, pace
    )


def start_account_scoring(
    spark: SparkSession,
    data_folder: str,
    bundle_path: str,
    features_path: str,
    output_folder: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Score each incoming account from its stored features with a saved model bundle, and append the score.

    Accounts missing from the feature table are held in a pending table and scored on the first trigger
    after their features become available. The output never contains an account without a score.
    """
    bundle = ModelBundle.load(spark, bundle_path)
    account_stream = get_account_labels(
        table_stream(spark, data_folder, ACCOUNTS, pace)
    )

    def read_features() -> DataFrame:
        return spark.read.parquet(
            files.require_path(spark, features_path, "Feature table")
        ).drop("label")

    def score_accounts(accounts: DataFrame, features: DataFrame) -> DataFrame:
        return bundle.score(
            accounts.join(features, "account_id"), account_stream.columns
        )

    scores_table = output_table(
        spark,
        output_folder,
        [],
        score_accounts(account_stream, read_features()).schema,
        pace,
    )
    pending_table = output_table(
        spark, output_folder, [], account_stream.schema, pace, "pending"
    )

    def write_batch(accounts: DataFrame, batch_id: int) -> None:
        unscored_df = materialize(
            accounts.unionByName(pending_table.read(batch_id - 1))
            if batch_id
            else accounts
        )
        if batch_id and unscored_df.isEmpty():
            return
        features = materialize(
            filter_by_key(read_features(), "account_id", unscored_df)
        )
        # Commit the pending accounts first, so a batch replayed with newer features can't score an account twice.
        pending_table.replace(
            filter_by_key(unscored_df, "account_id", features, how="anti"), batch_id
        )
        ready_df = filter_by_key(
            unscored_df, "account_id", pending_table.read(batch_id), how="anti"
        )
        scores_table.upsert(score_accounts(ready_df, features), batch_id)

    stream_with_heartbeat = union_by_name(
        [account_stream, heartbeat_stream(spark)]
    ).filter("account_id IS NOT NULL")
    return StreamJob(
        [start(stream_with_heartbeat, output_folder, write_batch, pace)],
        scores_table.read,
    )
