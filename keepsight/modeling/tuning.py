"""Hyperparameter tuning on held-out data."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_last, lit

from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import parallel_map, create_local_dataframe, materialize
from keepsight.evaluation.ranking import compute_ranking_metrics
from keepsight.modeling.fitting import FittingSet, random_forest, score
from keepsight.modeling.logistic import fit_regularization_path
from keepsight.modeling.splitting import SEED, stratified_folds
from keepsight.modeling.trees import Tree, prune_to_depth, forest_score, node_tables

# Each histogram bin holds two class weights and a row count.
_BYTES_PER_BIN = 24


def regularization_path(
    train_df: DataFrame, holdout_df: DataFrame, exponents: Sequence[int] = range(-3, 2)
) -> DataFrame:
    """Return logistic regression fit statistics and holdout ROC AUC for each `c = 10 ** exponent`."""
    spark = train_df.sparkSession
    fitting_set = FittingSet.of(train_df)
    linear_models = fit_regularization_path(
        fitting_set.vectors, [10.0**exponent for exponent in exponents]
    )
    models = {
        exponent: PipelineModel([fitting_set.preprocessor, linear_model])
        for exponent, linear_model in zip(exponents, linear_models, strict=True)
    }
    scored = union_by_name(
        score(model, holdout_df, ["label"]).withColumn("c_exponent", lit(exponent))
        for exponent, model in models.items()
    )
    roc_aucs = dict(
        compute_ranking_metrics(scored, ["c_exponent"])
        .select("c_exponent", "roc_auc")
        .collect()
    )
    fits = {exponent: model.stages[-1].fitted for exponent, model in models.items()}
    return create_local_dataframe(
        spark,
        [
            (
                exponent,
                fit.objective,
                fit.iterations,
                math.hypot(*fit.coefficients),
                roc_aucs.get(exponent),
            )
            for exponent, fit in fits.items()
        ],
        "c_exponent int, objective double, iterations int, coefficient_norm double, holdout_roc_auc double",
    )


def _is_top_of_deeper_forest(
    forest: RandomForestClassifier, depth: int, width: int
) -> bool:
    """Return whether each level up to `depth` fits in one pass, so a deeper forest makes the same random draws."""
    features_per_node = (
        math.ceil(math.sqrt(width))
        if forest.getFeatureSubsetStrategy() == "sqrt"
        else width
    )
    n_bins = (
        forest.getNumTrees()
        * 2 ** (depth - 1)
        * features_per_node
        * forest.getMaxBins()
    )
    return depth > 0 and n_bins * _BYTES_PER_BIN <= forest.getMaxMemoryInMB() * 1024**2


def forest_depth_search(
    rows: DataFrame,
    depths: Sequence[int] = (4, 6, 8),
    fold_count: int = 3,
    forest: RandomForestClassifier | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate each depth on the same stratified folds and flag the best mean ROC AUC (shallowest on ties).

    Preprocessing and class weights are fitted on each fold's training rows and shared across depths.
    Shallower forests are pruned from the deepest one whenever that is equivalent to retraining.
    """
    spark = rows.sparkSession
    forest = forest or random_forest(seed=seed)
    folds_df = stratified_folds(rows, fold_count, seed)

    def score_fold(fold: int) -> DataFrame:
        fitting_set = FittingSet.of(folds_df.filter(col("fold") != fold))
        design = fitting_set.preprocessor.design
        holdout_df = design.encode(folds_df.filter(col("fold") == fold))
        width = len(design.columns())
        fit_depths = {
            depth: (
                max(depths) if _is_top_of_deeper_forest(forest, depth, width) else depth
            )
            for depth in depths
        }

        def fit_forest(depth: int) -> tuple[int, list]:
            return depth, node_tables(
                spark, fitting_set.fit(forest.copy({forest.maxDepth: depth}))
            )

        node_tables_by_depth = dict(
            parallel_map(spark, fit_forest, set(fit_depths.values()))
        )

        def score_depth(depth: int) -> DataFrame:
            trees = [
                Tree.of(prune_to_depth(nodes, depth))
                for nodes in node_tables_by_depth[fit_depths[depth]]
            ]
            scored = holdout_df.select(
                "fold", "label", forest_score(trees, col("codes")).alias("score")
            )
            return materialize(scored).withColumn("max_depth", lit(depth))

        return union_by_name(parallel_map(spark, score_depth, depths))

    summary = materialize(
        compute_ranking_metrics(
            union_by_name(parallel_map(spark, score_fold, range(fold_count))),
            ["max_depth", "fold"],
        )
        .groupBy("max_depth")
        .agg(
            F.sum(col("positive_count") + col("negative_count")).alias(
                "evaluated_rows"
            ),
            avg("roc_auc").alias("mean_roc_auc"),
            F.min("roc_auc").alias("min_roc_auc"),
            F.max("roc_auc").alias("max_roc_auc"),
        )
    )
    best = summary.orderBy(desc_nulls_last("mean_roc_auc"), "max_depth").first()
    return summary.withColumn("is_best", col("max_depth") == best.max_depth)
