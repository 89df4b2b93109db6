"""Queries for training, tuning, scoring and explaining the churn models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from keepsight.core.runtime import (
    create_local_dataframe,
    new_scratch_path,
    repartition_for_heavy_tasks,
)
from keepsight.modeling import contributions, fitting, importance, tuning
from keepsight.modeling.logistic import PenalisedLogisticRegression
from keepsight.modeling.splitting import KEY, SEED, in_refit
from keepsight.plans import feature_tables, models, reports
from keepsight.plans.report_files import write_importance_report
from keepsight.queries import periods


def train_and_evaluate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train, tune, refit and save both models, and return their validation and test metrics."""
    return models.train_models(
        spark, data_folder, new_scratch_path(spark, "training")
    ).metrics


def score_accounts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train, save and reload both models, and return scores and predictions for every account."""
    folder = new_scratch_path(spark, "training")
    models.train_models(spark, data_folder, folder)
    return models.score_accounts(
        spark,
        f"{folder}/{models.MODELS_FOLDER}",
        f"{folder}/{models.FEATURE_TABLE}",
        f"{folder}/scores.parquet",
    )


def churn_driver_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the modelling section of the churn report and return the random forest's top 15 churn drivers."""
    return reports.write_model_report(
        spark, data_folder, new_scratch_path(spark, "report")
    )["driver_summary"]


def out_of_time_backtest(
    spark: SparkSession,
    data_folder: str,
    cutoffs: Sequence[date] = periods.BACKTEST_CUTOFFS,
) -> DataFrame:
    """Backtest both models on a later quarter's churn and return the metrics."""
    return models.backtest(spark, data_folder, cutoffs).metrics


def _split_accounts(spark: SparkSession, data_folder: str) -> DataFrame:
    return feature_tables.split_accounts(
        feature_tables.staged_features(spark, data_folder)
    )


def _train_and_score(
    spark: SparkSession, data_folder: str, classifier: Estimator
) -> DataFrame:
    accounts = _split_accounts(spark, data_folder)
    model = fitting.fit_model(accounts.filter("split_name = 'train'"), classifier)
    return fitting.score(
        model, repartition_for_heavy_tasks(accounts, KEY), [KEY, "label", "split_name"]
    )


def random_forest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a random forest on the train split and score every account."""
    return _train_and_score(spark, data_folder, fitting.random_forest())


def custom_classifier(
    spark: SparkSession, data_folder: str, classifier: Estimator | None = None
) -> DataFrame:
    """Fit a classifier (gradient-boosted trees by default) on the train split and score every account."""
    classifier = classifier or GBTClassifier(
        maxIter=20, maxDepth=3, stepSize=0.2, weightCol="weight", seed=SEED
    )
    return _train_and_score(spark, data_folder, classifier)


def _refit_forest(
    spark: SparkSession, data_folder: str
) -> tuple[PipelineModel, DataFrame]:
    accounts = _split_accounts(spark, data_folder)
    return (
        fitting.fit_model(accounts.filter(in_refit()), fitting.random_forest()),
        accounts,
    )


def feature_importance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank all features by random forest importance, export the ranking as CSV and return it."""
    forest, _ = _refit_forest(spark, data_folder)
    importances = importance.feature_importances(spark, {fitting.RANDOM_FOREST: forest})
    write_importance_report(
        importances,
        f"{new_scratch_path(spark, 'importance')}/{models.IMPORTANCE_REPORT}",
    )
    return importances


def permutation_importance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the drop in the random forest's test ROC AUC when each input feature is permuted."""
    forest, accounts = _refit_forest(spark, data_folder)
    return importance.permutation_importance(forest, accounts.filter(~in_refit()))


def forest_score_contributions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each input feature's Shapley value for every account's random forest score."""
    return contributions.forest_contributions(*_refit_forest(spark, data_folder))


def driver_stability_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report whether each feature is in the forest's top ten by impurity, permutation and Shapley importance."""
    return reports.write_driver_stability_report(
        spark, data_folder, new_scratch_path(spark, "report")
    )


def forest_parameter_search(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the random forest's cross-validated ROC AUC at depths 4, 6 and 8, excluding the test split."""
    return tuning.forest_depth_search(
        _split_accounts(spark, data_folder).filter(in_refit())
    )


def _fit_period_regression(
    spark: SparkSession, data_folder: str
) -> tuple[PipelineModel, DataFrame]:
    accounts = feature_tables.accounts_by_period(
        spark, data_folder, periods.FITTING_END
    )
    return (
        fitting.fit_model(accounts.filter("is_fitting"), PenalisedLogisticRegression()),
        accounts,
    )


def logistic_regression(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the coefficients of a class-balanced fit on the training period, with the intercept at index -1."""
    model, _ = _fit_period_regression(spark, data_folder)
    linear_model = model.stages[-1].fitted
    names = [
        "(intercept)",
        *(column.feature for column in fitting.get_design(model).columns()),
    ]
    terms = enumerate(
        zip(names, [linear_model.intercept, *linear_model.coefficients], strict=True),
        start=-1,
    )
    return create_local_dataframe(
        spark,
        [
            (index, name, coefficient, linear_model.objective)
            for index, (name, coefficient) in terms
        ],
        "feature_index int, feature string, coefficient double, objective double",
    )


def linear_score_contributions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit the regression on the training period and return each feature's log-odds contribution per account."""
    model, accounts = _fit_period_regression(spark, data_folder)
    return contributions.compute_linear_contributions(
        model, accounts, accounts.filter("is_fitting")
    )


def regularization_path(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit the regression on the training period at five penalty strengths and report out-of-time ROC AUC."""
    accounts = feature_tables.accounts_by_period(
        spark, data_folder, periods.FITTING_END
    )
    return tuning.regularization_path(
        accounts.filter("is_fitting"), accounts.filter("NOT is_fitting")
    )
