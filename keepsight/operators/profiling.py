"""Data profiling for the raw tables and the feature table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from keepsight.core.ordering import with_running_totals, rank_top_n
from keepsight.core.quantiles import ColumnSummary, summarize_columns
from keepsight.core.reshape import columns_of_type, numbers_as_rows, union_by_name
from keepsight.core.runtime import create_local_dataframe
from keepsight.evaluation.ranking import compute_ranking_metrics
from keepsight.functions.arithmetic import sum_or_zero, integer_divide
from keepsight.functions.names import named, quote_identifier

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def count_missing_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the null or NaN values per row across the given columns."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    exprs = [
        (
            f"nanvl({quote_identifier(name)}, null)"
            if name in float_columns
            else quote_identifier(name)
        )
        for name in columns
    ]
    return F.expr(" + ".join(f"int({expr} IS NULL)" for expr in exprs))


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, column and missing cell counts of each table."""
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            sum_or_zero(count_missing_cells(df, df.columns)).alias("missing_cells"),
        )
        for name, df in tables.items()
    )


def table_preview(tables: Mapping[str, DataFrame], row_count: int = 5) -> DataFrame:
    """Return the first rows of each table as JSON, sorted by all columns for a deterministic order."""
    previews = []
    for name, df in tables.items():
        columns = [named(column_name) for column_name in df.columns]
        first_rows = rank_top_n(
            df, [column.asc_nulls_last() for column in columns], row_count, "row_no"
        )
        row_json = to_json(struct(*columns), {"ignoreNullFields": "false"})
        previews.append(
            first_rows.select(
                lit(name).alias("table_name"), "row_no", row_json.alias("row_json")
            )
        )
    return union_by_name(previews)


def _feature_columns(features: DataFrame, *types: type) -> list[str]:
    return columns_of_type(features.drop("account_id", "churn_flag"), *types)


def _sample_stddev(summary: ColumnSummary) -> float | None:
    if summary.count < 2:
        return None
    return math.sqrt(summary.population_variance * summary.count / (summary.count - 1))


def numeric_summary(features: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric feature of a materialized table."""
    summaries = summarize_columns(
        features, _feature_columns(features, NumericType), list(QUARTILES.values())
    )
    return create_local_dataframe(
        features.sparkSession,
        [
            (
                name,
                stats.count,
                stats.mean,
                _sample_stddev(stats),
                stats.minimum,
                *stats.quantiles,
                stats.maximum,
            )
            for name, stats in summaries.items()
        ],
        "feature string, value_count bigint, mean double, std double, "
        "min_value double, p25 double, p50 double, p75 double, max_value double",
    )


def approx_numeric_summary(
    features: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Summarize the numeric features in a single pass.

    Only the quartiles are approximate, with a relative rank error of at most `rank_error`.
    """
    approx_quartiles = percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        numbers_as_rows(features, _feature_columns(features, NumericType))
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            avg("value").alias("mean"),
            F.min("value").alias("min_value"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )


def top_spread_features(summary: DataFrame, top_n: int = 12) -> DataFrame:
    """Return the `numeric_summary` rows with the highest standard deviation, ranked in `spread_rank`."""
    return rank_top_n(
        summary, [desc_nulls_last("std"), "feature"], top_n, "spread_rank"
    )


def cohort_means(features: DataFrame) -> DataFrame:
    """Compute the mean of each numeric and boolean feature for the retained and churned cohorts, ignoring nulls."""
    values = numbers_as_rows(
        features,
        _feature_columns(features, NumericType, BooleanType),
        keep=["churn_flag"],
    )
    aggregations = []
    for cohort, is_member in (
        ("retained", ~col("churn_flag")),
        ("churned", col("churn_flag")),
    ):
        value = when(is_member, col("value"))
        aggregations += [
            count(value).alias(f"{cohort}_count"),
            avg(value).alias(f"{cohort}_mean"),
        ]
    return values.groupBy("feature").agg(*aggregations)


def leakage_audit(features: DataFrame, forward_features: DataFrame) -> DataFrame:
    """Check for target leakage by comparing how well each feature predicts past versus future churn.

    Each numeric and boolean feature is scored by its exact univariate ROC AUC, both in `features` and in
    `forward_features`, which has a fixed cutoff and a forward-looking `label`. Nulls are excluded, and values
    equal to six decimals are ties. `strength_ratio` compares the two AUCs regardless of direction.
    """
    columns = _feature_columns(features, NumericType, BooleanType)
    views = {
        "snapshot": features.withColumn("label", col("churn_flag").cast("int")),
        "forward": forward_features,
    }
    values = union_by_name(
        numbers_as_rows(df, columns, ["label"]).withColumn("view", lit(view))
        for view, df in views.items()
    )
    cases = values.filter("value IS NOT NULL").withColumn("score", bround("value", 6))
    all_features = create_local_dataframe(
        features.sparkSession, zip(columns), "feature string"
    )

    def build_view_metrics(view: str) -> list[Column]:
        in_view = col("view") == view
        account_count = sum_or_zero(
            when(in_view, col("positive_count") + col("negative_count"))
        )
        return [
            account_count.alias(f"{view}_count"),
            F.max(when(in_view, col("roc_auc"))).alias(f"{view}_auc"),
        ]

    def auc_strength(auc_column: str) -> Column:
        return greatest(auc_column, 1 - col(auc_column))

    metrics = union_by_name(
        [compute_ranking_metrics(cases, ["feature", "view"]), all_features]
    )
    pivoted = metrics.groupBy("feature").agg(
        *build_view_metrics("snapshot"), *build_view_metrics("forward")
    )
    return pivoted.withColumn(
        "strength_ratio", auc_strength("snapshot_auc") / auc_strength("forward_auc")
    )


def churn_rate_by_band(
    features: DataFrame, columns: Sequence[str], band_count: int = 10
) -> DataFrame:
    """Compute the churn rate per quantile band of each column. Bands ascend by value, with nulls in band 0.

    An account's band is based on the number of accounts with a strictly smaller value, so ties share a band.
    """
    value = col("value")
    by_value = (
        features.unpivot(
            "churn_flag",
            [quote_identifier(name) for name in columns],
            "feature",
            "value",
        )
        .groupBy("feature", "value")
        .agg(
            count("*").alias("accounts"),
            count_if("churn_flag").alias("churned"),
            count(value).alias("known"),
        )
    )
    rank_band = 1 + integer_divide(col("known_before") * band_count, "known_total")
    return (
        with_running_totals(by_value, ["feature"], ["value"], ["known"])
        .groupBy(
            "feature",
            when(value.isNull(), 0).otherwise(rank_band).cast("int").alias("band"),
        )
        .agg(
            F.sum("accounts").alias("account_count"),
            F.sum("churned").alias("churned_count"),
            (F.sum("churned") / F.sum("accounts")).alias("churn_rate"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def category_shares(df: DataFrame, group: str, category: str) -> DataFrame:
    """Compute each category's share of its group's rows. The denominator includes rows with a null category."""
    counts = (
        df.filter(isnotnull(group))
        .groupBy(group, category)
        .agg(count("*").alias("row_count"))
    )
    with_totals = counts.withColumn(
        "group_rows", F.sum("row_count").over(Window.partitionBy(group))
    )
    return with_totals.filter(isnotnull(category)).withColumn(
        "share", col("row_count") / col("group_rows")
    )
