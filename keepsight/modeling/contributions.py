"""Additive feature contributions that explain each account's score."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, inline, lit

from keepsight.core.runtime import repartition_for_heavy_tasks
from keepsight.functions.names import array_literal
from keepsight.modeling.fitting import get_design, get_input_columns
from keepsight.modeling.forests import shapley_values
from keepsight.modeling.splitting import KEY


def _explode_contributions(input_columns: Sequence[str]) -> Column:
    """Explode a `contributions` array, ordered like `input_columns`, into (`feature`, `contribution`) rows."""
    pairs = arrays_zip(
        array_literal(list(input_columns), "array<string>"), "contributions"
    )
    return inline(pairs).alias("feature", "contribution")


def compute_linear_contributions(
    model: PipelineModel, df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Compute each feature's log-odds contribution relative to `base_log_odds`, the mean training row's log-odds."""
    design = get_design(model)
    linear_model = model.stages[-1].fitted
    input_columns = get_input_columns(df)
    spans = design.spans()
    means = (
        model.stages[0]
        .transform(train_df)
        .select(Summarizer.mean(col("features")))
        .first()[0]
        .toArray()
    )
    categorical_columns = {column.name for column in design.categorical}

    def compute_contribution(name: str) -> Column:
        if name not in spans:
            return lit(0.0)
        encoded = col("codes")[list(spans).index(name)]
        weights = [linear_model.coefficients[i] for i in spans[name]]
        term = (
            array_literal([*weights, 0], "array<double>")[encoded.cast("int")]
            if name in categorical_columns
            else encoded * weights[0]
        )
        return term - float(np.dot(weights, means[spans[name]]))

    contributions = design.vectorize(design.encode(df)).select(
        KEY,
        array(*map(compute_contribution, input_columns)).alias("contributions"),
        linear_model.churn_probability(col("features")).alias("score"),
    )
    base_log_odds = lit(
        linear_model.intercept + float(np.dot(linear_model.coefficients, means))
    ).alias("base_log_odds")
    return contributions.select(
        KEY, _explode_contributions(input_columns), base_log_odds, "score"
    )


def forest_contributions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Compute exact Shapley values for a random forest: `base_score` plus an account's contributions equals `score`."""
    input_columns = get_input_columns(df)
    accounts = repartition_for_heavy_tasks(
        get_design(model).encode(df).select(KEY, "codes"), KEY
    )
    return shapley_values(model, accounts, input_columns).select(
        KEY, _explode_contributions(input_columns), "base_score", "score"
    )
