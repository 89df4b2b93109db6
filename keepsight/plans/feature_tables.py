"""Jobs that write the feature table, its monthly history and the training set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepsight.core import files
from keepsight.core.runtime import parallel_map, materialize, tuned_for_wide_rows
from keepsight.modeling.splitting import (
    KEY,
    SplitPlan,
    in_refit,
    to_labelled,
    stratified_split,
    with_fitting_period,
)
from keepsight.operators.features import account_features
from keepsight.operators.history import monthly_features
from keepsight.plans.ingest import read_delivered_tables
from keepsight.sources.tables import Tables, read_tables, replace_table


def build_feature_table(
    spark: SparkSession, data_folder: str, output_path: str
) -> DataFrame:
    """Write one feature row per account in a data folder and return the stored table."""
    with tuned_for_wide_rows(spark):
        return replace_table(
            account_features(read_tables(spark, data_folder)), output_path
        )


def build_feature_table_from_exports(
    spark: SparkSession, source: str, output_path: str, file_prefix: str = ""
) -> DataFrame:
    """Write the feature table from a landing folder or archive of CSV files and return the stored table."""
    materialized_tables = parallel_map(
        spark, materialize, read_delivered_tables(spark, source, file_prefix)
    )
    return replace_table(account_features(Tables(*materialized_tables)), output_path)


def backfill_monthly_features(
    spark: SparkSession,
    data_folder: str,
    output_path: str,
    first_cutoff: date,
    last_cutoff: date,
) -> DataFrame:
    """Overwrite the monthly `cutoff_date` partitions in the given range and return the full history table.

    Partitions outside the range are left unchanged.
    """
    history = monthly_features(
        read_tables(spark, data_folder), first_cutoff, last_cutoff
    )
    existing_partitions = {
        name
        for name in files.list_folder(spark, output_path)
        if f"cutoff_date={first_cutoff}" <= name <= f"cutoff_date={last_cutoff}"
    }
    if existing_partitions:
        # Clear stale partitions explicitly: dynamic overwrite skips months that no longer have any customers.
        history = materialize(history)
        new_partitions = {
            f"cutoff_date={month}"
            for (month,) in history.select("cutoff_date").distinct().collect()
        }
        for name in existing_partitions - new_partitions:
            replace_table(history.drop("cutoff_date").limit(0), f"{output_path}/{name}")

    writer = history.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(output_path, mode="overwrite", partitionBy="cutoff_date")
    return (
        spark.read.schema(history.schema).parquet(output_path).select(*history.columns)
    )


def staged_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Materialize a data folder's feature table so that repeated modelling passes don't recompute it."""
    with tuned_for_wide_rows(spark):
        return materialize(account_features(read_tables(spark, data_folder)))


def split_accounts(features: DataFrame, plan: SplitPlan = SplitPlan()) -> DataFrame:
    """Convert a stored feature table to labelled model inputs with a stratified `split_name` assignment."""
    return stratified_split(to_labelled(features), plan)


def accounts_by_period(
    spark: SparkSession, data_folder: str, signed_up_before: date
) -> DataFrame:
    """Materialize labelled model inputs, setting `is_fitting` for accounts that signed up before the given date."""
    tables = read_tables(spark, data_folder)
    flagged_tables = tables._replace(
        accounts=with_fitting_period(tables.accounts, signed_up_before)
    )
    return materialize(to_labelled(account_features(flagged_tables)))


def export_training_set(
    spark: SparkSession,
    data_folder: str,
    output_path: str,
    plan: SplitPlan = SplitPlan(),
) -> DataFrame:
    """Write the labelled model inputs partitioned by split and return the stored table."""
    split_df = split_accounts(staged_features(spark, data_folder), plan)
    inputs = split_df.drop(KEY, "label", "split_name")
    output_df = split_df.select(
        KEY, "label", "split_name", in_refit().alias("in_refit"), inputs["*"]
    )
    return replace_table(output_df, output_path, "split_name")
