"""Exploration and modelling reports on churn, written as one Parquet table per section."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import NumericType

from keepsight.core.reshape import columns_of_type, numbers_as_rows, union_by_name
from keepsight.core.runtime import parallel_map, materialize
from keepsight.evaluation.cases import MODEL_AND_SPLIT
from keepsight.evaluation.comparison import filter_test_split
from keepsight.evaluation.decisions import confusion_matrix
from keepsight.modeling.fitting import RANDOM_FOREST, fit_model, random_forest
from keepsight.modeling.importance import driver_stability, driver_summary
from keepsight.modeling.splitting import in_refit, split_overview
from keepsight.modeling.training import train_and_evaluate
from keepsight.operators import profiling, segments
from keepsight.operators.features import account_features
from keepsight.plans.feature_tables import split_accounts, staged_features
from keepsight.sources.tables import read_raw_tables, replace_table, table_path

Sections = dict[str, DataFrame]


def _write_sections(
    spark: SparkSession, sections: Sections, report_folder: str
) -> Sections:
    tables = parallel_map(
        spark,
        lambda name: replace_table(sections[name], table_path(report_folder, name)),
        sections,
    )
    return dict(zip(sections, tables, strict=True))


def write_exploration_report(
    spark: SparkSession, data_folder: str, report_folder: str
) -> Sections:
    """Write the table overview, class distribution, churn rate by segment and highest-variance features."""
    raw_tables = read_raw_tables(spark, data_folder)
    summary = profiling.numeric_summary(
        materialize(account_features(raw_tables.typed()))
    )
    sections = {
        "table_overview": profiling.table_overview(raw_tables._asdict()),
        "target_distribution": segments.target_distribution(raw_tables.accounts),
        "churn_rate_by_segment": segments.churn_rate_by_segment(raw_tables.accounts),
        "top_spread_features": profiling.top_spread_features(summary),
    }
    return _write_sections(spark, sections, report_folder)


def exploration_figures(sections: Sections) -> DataFrame:
    """Unpivot the exploration report's numeric values into rows of `section`, `item`, `metric` and `amount`."""
    item_columns = {
        "table_overview": col("table_name"),
        "target_distribution": when(col("churn_flag"), "churned").otherwise("retained"),
        "churn_rate_by_segment": concat_ws("=", "segment_column", "segment_value"),
        "top_spread_features": col("feature"),
    }

    def unpivot_section(name: str) -> DataFrame:
        section_df = sections[name].withColumns(
            {"section": lit(name), "item": item_columns[name]}
        )
        return numbers_as_rows(
            section_df,
            columns_of_type(section_df, NumericType),
            ["section", "item"],
            "metric",
        )

    return union_by_name(map(unpivot_section, item_columns)).withColumnRenamed(
        "value", "amount"
    )


def write_model_report(
    spark: SparkSession,
    data_folder: str,
    report_folder: str,
    classifiers: Mapping[str, Estimator] | None = None,
    explained_model: str = RANDOM_FOREST,
) -> Sections:
    """Train the models and write the split overview, metrics, test confusion matrices and top churn drivers."""
    features = staged_features(spark, data_folder)
    split_df = split_accounts(features)
    run = train_and_evaluate(split_df, classifiers)
    sections = {
        "split_overview": split_overview(split_df),
        "model_metrics": run.metrics,
        "test_confusion_matrices": confusion_matrix(
            filter_test_split(run.metrics), MODEL_AND_SPLIT
        ),
        "driver_summary": driver_summary(run.bundles[explained_model].model, features),
    }
    return _write_sections(spark, sections, report_folder)


def write_driver_stability_report(
    spark: SparkSession, data_folder: str, report_folder: str
) -> DataFrame:
    """Fit a random forest and write a comparison of its top churn drivers across three feature importance methods."""
    split_df = split_accounts(staged_features(spark, data_folder))
    forest = fit_model(split_df.filter(in_refit()), random_forest())
    stability_df = driver_stability(forest, split_df, split_df.filter(~in_refit()))
    return replace_table(stability_df, table_path(report_folder, "driver_stability"))
