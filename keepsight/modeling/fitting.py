"""Fit a probabilistic classifier with the standard preprocessing, and score rows with the fitted model."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from keepsight.core.runtime import checkpoint, run_in_parallel, tuned_for_wide_rows
from keepsight.evaluation.decisions import DEFAULT_THRESHOLD
from keepsight.functions.names import array_literal
from keepsight.modeling.logistic import (
    LinearChurnModel,
    LinearFit,
    PenalisedLogisticRegression,
)
from keepsight.modeling.preprocessing import Design, Preprocessor, PreprocessorModel
from keepsight.modeling.splitting import (
    KEY,
    LEAKAGE_COLUMNS,
    SEED,
    label_counts,
    with_balanced_weights,
)
from keepsight.modeling.trees import forest_score, is_forest, extract_trees

LOGISTIC_REGRESSION = "Logistic Regression"
RANDOM_FOREST = "Random Forest"

_METADATA_COLUMNS = (KEY, "label", "split_name", "in_refit", "fold", "is_fitting")


def random_forest(
    tree_count: int = 300, max_depth: int = 8, seed: int = SEED
) -> RandomForestClassifier:
    """Build a class-weighted random forest with bootstrapping, Gini impurity and sqrt feature subsampling."""
    return RandomForestClassifier(
        numTrees=tree_count,
        maxDepth=max_depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        minInstancesPerNode=1,
        cacheNodeIds=True,
        weightCol="weight",
        seed=seed,
    )


def default_classifiers(seed: int = SEED) -> dict[str, Estimator]:
    """Return the two classifiers compared during training, keyed by name."""
    return {
        LOGISTIC_REGRESSION: PenalisedLogisticRegression(),
        RANDOM_FOREST: random_forest(seed=seed),
    }


def get_input_columns(rows: DataFrame) -> list[str]:
    """Return the model input columns, excluding metadata and target leakage columns."""
    return [
        name for name in rows.columns if name not in _METADATA_COLUMNS + LEAKAGE_COLUMNS
    ]


def _task_count(row_count: int) -> int:
    """Return the number of training partitions.

    Every task shuffles statistics for all active tree nodes, so the count grows sublinearly with the rows.
    """
    return math.ceil(math.sqrt(row_count / 125))


@dataclass(frozen=True)
class FittingSet:
    """A fitted preprocessor and its training data as `features`, `label` and `weight`.

    One set can be reused to fit any number of classifiers.
    """

    preprocessor: PreprocessorModel
    vectors: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> "FittingSet":
        """Build a training set from materialized, labelled rows. Raises ValueError unless both classes are present.

        Random forest training is sensitive to partitioning, row order and floating-point rounding.
        Rows are therefore partitioned and sorted deterministically, and values and weights are cast
        to single precision, so the result does not depend on the cluster's summation order.
        """
        with tuned_for_wide_rows(rows.sparkSession):
            counts, preprocessor = run_in_parallel(
                rows.sparkSession,
                lambda: label_counts(rows),
                lambda: Preprocessor(get_input_columns(rows)).fit(rows),
            )
        if set(counts) != {0, 1}:
            raise ValueError(
                f"Fitting needs both churned and retained accounts, but the label counts are {counts}."
            )
        design = preprocessor.design
        encoded_df = design.encode(rows).select(
            KEY, "label", col("codes").cast("array<float>")
        )
        partitioned_df = (
            with_balanced_weights(encoded_df, counts)
            .repartition(_task_count(sum(counts.values())), KEY)
            .sortWithinPartitions(KEY, "label", "codes")
        )
        vectors = design.vectorize(
            partitioned_df.select("codes", "label", col("weight").cast("float"))
        )
        with tuned_for_wide_rows(rows.sparkSession):
            return cls(preprocessor, checkpoint(vectors.drop("codes")))

    def fit(self, classifier: Estimator) -> PipelineModel:
        """Fit the classifier and return it in a pipeline with the preprocessor. It must output `probability`."""
        classifier_model = classifier.copy().fit(self.vectors)
        if "probability" not in classifier_model.transform(self.vectors).columns:
            raise TypeError(f"{type(classifier).__name__} gives no probabilities.")
        return PipelineModel([self.preprocessor, classifier_model])


def fit_model(rows: DataFrame, classifier: Estimator) -> PipelineModel:
    """Fit the preprocessor and the classifier on labelled rows, using balanced class weights."""
    return FittingSet.of(rows).fit(classifier)


def get_design(model: PipelineModel) -> Design:
    """Return the model's fitted preprocessing parameters."""
    return model.stages[0].design


def score_vectors(
    model: PipelineModel, vectors: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score preprocessed rows, returning the `keep` columns and the churn probability as `score`."""
    predictions_df = model.stages[-1].transform(vectors.select(*keep, "features"))
    return predictions_df.select(
        *keep, vector_to_array(col("probability"))[1].alias("score")
    )


def _linear_score(design: Design, linear_fit: LinearFit, codes: Column) -> Column:
    """Compute a logistic regression's churn probability from `codes`, summing terms in feature vector order."""
    categorical_names = {column.name for column in design.categorical}
    log_odds = lit(linear_fit.intercept)
    for index, (name, span) in enumerate(design.spans().items()):
        coefficients = linear_fit.coefficients[span.start : span.stop]
        if name in categorical_names:
            log_odds += array_literal([*coefficients, 0], "array<double>")[
                codes[index].cast("int")
            ]
        else:
            log_odds += codes[index] * coefficients[0]
    return 1 / (1 + exp(-log_odds))


def score(
    model: PipelineModel,
    rows: DataFrame,
    keep: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the `keep` columns, each row's `score`, and a `prediction` that is 1 at or above the threshold."""
    if is_forest(model):
        churn_score = forest_score(
            extract_trees(rows.sparkSession, model), col("codes")
        )
        scores_df = (
            get_design(model).encode(rows).select(*keep, churn_score.alias("score"))
        )
    elif isinstance(model.stages[-1], LinearChurnModel):
        churn_score = _linear_score(
            get_design(model), model.stages[-1].fitted, col("codes")
        )
        scores_df = (
            get_design(model).encode(rows).select(*keep, churn_score.alias("score"))
        )
    else:
        scores_df = score_vectors(model, model.stages[0].transform(rows), keep)
    return scores_df.withColumn("prediction", (col("score") >= threshold).cast("int"))
