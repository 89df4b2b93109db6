"""Feature importance metrics. They show which inputs a model relies on, not what causes churn."""

import statistics
from collections.abc import Iterator, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    explode,
    expr,
    lit,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from keepsight.core.ordering import with_positions
from keepsight.core.runtime import (
    create_local_dataframe,
    materialize,
    repartition_for_heavy_tasks,
    run_in_parallel,
)
from keepsight.evaluation.packed import (
    PACKED_CASES_SCHEMA,
    compute_band_edges,
    pack_cases,
    compute_packed_roc_auc,
)
from keepsight.evaluation.ranking import compute_ranking_metrics
from keepsight.functions.names import named
from keepsight.modeling.contributions import forest_contributions
from keepsight.modeling.fitting import get_design, get_input_columns, score_vectors
from keepsight.modeling.preprocessing import DesignColumn
from keepsight.modeling.splitting import KEY, SEED
from keepsight.modeling.trees import (
    Forest,
    code_matrix,
    forest_score,
    is_forest,
    permuted_scores,
    extract_trees,
)
from keepsight.operators.profiling import cohort_means

# Sized so that the tree votes for all permuted variants of a batch fit in the CPU cache.
_PAIRS_PER_BATCH = 5000


def _ranked_columns(model: PipelineModel) -> list[tuple[int, DesignColumn, float]]:
    """Return (rank, design column, impurity importance) tuples, breaking ties by name.

    The list is empty if the model has no feature importances.
    """
    importances = getattr(model.stages[-1], "featureImportances", None)
    if importances is None:
        return []
    columns = get_design(model).columns()
    if len(columns) != len(importances):
        raise ValueError(
            f"The model has {len(importances)} importances for {len(columns)} design columns."
        )
    pairs = zip(columns, importances.toArray().tolist(), strict=True)
    sorted_pairs = sorted(pairs, key=lambda pair: (-pair[1], pair[0].feature))
    return [(rank, *pair) for rank, pair in enumerate(sorted_pairs, start=1)]


def feature_importances(
    spark: SparkSession, models: Mapping[str, PipelineModel], top: int | None = None
) -> DataFrame:
    """Return each tree model's impurity importance per design column, optionally limited to the `top` columns."""
    return create_local_dataframe(
        spark,
        [
            (name, column.feature, importance, rank)
            for name, model in models.items()
            for rank, column, importance in _ranked_columns(model)[:top]
        ],
        "model_name string, feature string, importance double, importance_rank int",
    )


def _raw_column(column: DesignColumn) -> Column:
    """Return the design column before imputation and scaling. Category levels are boolean; nulls are preserved."""
    value = named(column.source_column)
    if column.column_role == "categorical":
        return value == column.feature.removeprefix(f"{column.source_column}_")
    return value


def driver_summary(
    model: PipelineModel, features: DataFrame, listed: int = 15, contrasted: int = 10
) -> DataFrame:
    """A tree model's strongest churn drivers, the first of them with churned and retained means side by side."""
    top_columns = [
        _raw_column(column).alias(str(rank))
        for rank, column, _ in _ranked_columns(model)[:contrasted]
    ]
    means_df = cohort_means(features.select("churn_flag", *top_columns))
    means_by_rank_df = means_df.selectExpr(
        "int(feature) AS importance_rank", "retained_mean", "churned_mean"
    )
    retained = col("retained_mean")
    churned = col("churned_mean")
    metrics = {
        "importance": col("importance"),
        "retained_mean": retained,
        "churned_mean": churned,
        "absolute_gap": churned - retained,
        "churned_vs_retained_ratio": try_divide(churned, retained),
    }
    return (
        feature_importances(features.sparkSession, {"explained": model}, listed)
        .join(means_by_rank_df, "importance_rank", "left")
        .select(
            "importance_rank",
            "feature",
            *(bround(metric, 3).alias(name) for name, metric in metrics.items()),
        )
        .orderBy("importance_rank")
    )


def _with_permuted_pairs(accounts: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Pair each account, once per `repeat`, with the account at the same position in another random permutation."""
    replicated_df = accounts.withColumn(
        "repeat", explode(sequence(lit(0), lit(repeats)))
    )
    hashed_df = replicated_df.withColumn("lot", xxhash64(lit(seed), "repeat", KEY))
    indexed_df = with_positions(hashed_df, ["repeat"], ["lot", KEY])
    permuted_df = indexed_df.filter("repeat > 0").select(
        "repeat", "position", col("own").alias("donated")
    )
    return (
        indexed_df.filter("repeat = 0")
        .select("position", "label", "own")
        .join(permuted_df, "position")
    )


def _permuted_scores(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Score each pair's `own` codes with the code at index `swapped` replaced by its `donated` value.

    An index one past the last code replaces nothing and gives the baseline score.
    """
    exploded_df = pairs.withColumn("swapped", explode(sequence(lit(0), size("own"))))
    permuted_df = exploded_df.withColumn(
        "codes", expr("transform(own, (code, i) -> if(i = swapped, donated[i], code))")
    )
    return score_vectors(
        model, get_design(model).vectorize(permuted_df), ["repeat", "label", "swapped"]
    )


def _permuted_roc_aucs(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Compute the `roc_auc` of the `_permuted_scores` of materialized pairs, per `swapped` index and repeat."""
    if not is_forest(model):
        return compute_ranking_metrics(
            materialize(
                _permuted_scores(model, repartition_for_heavy_tasks(pairs, "position"))
            ),
            ["swapped", "repeat"],
        )
    trees = extract_trees(pairs.sparkSession, model)
    variant_count = len(get_design(model).spans()) + 1
    band_edges = compute_band_edges(
        pairs.filter("repeat = 1").select(
            forest_score(trees, col("own")).alias("score")
        )
    )
    forest = Forest.of(trees)

    def score_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                batch.slice(start, _PAIRS_PER_BATCH)
                for start in range(0, len(batch), _PAIRS_PER_BATCH)
            )
            codes = (
                (code_matrix(chunk["own"]), code_matrix(chunk["donated"]))
                for chunk in chunks
            )
            scores = np.hstack(
                [
                    permuted_scores(forest, original, permuted)
                    for original, permuted in codes
                ]
            )
            repeats, labels = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("repeat", "label")
            )
            packed_batches = [
                pack_cases(
                    repeat * variant_count + swapped_index,
                    label,
                    variant_scores,
                    band_edges,
                )
                for repeat, label in product(np.unique(repeats), (0, 1))
                for swapped_index, variant_scores in enumerate(
                    scores[:, (repeats == repeat) & (labels == label)]
                )
            ]
            yield from pa.Table.from_batches(
                packed_batches
            ).combine_chunks().to_batches()

    roc_auc_df = compute_packed_roc_auc(
        repartition_for_heavy_tasks(pairs, "position").mapInArrow(
            score_and_pack, PACKED_CASES_SCHEMA
        )
    )
    return roc_auc_df.withColumn("swapped", col("series") % variant_count)


def permutation_importance(
    model: PipelineModel, rows: DataFrame, repeats: int = 5, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each input is permuted across all labelled rows.

    Inputs are preprocessed independently, so permuting one amounts to taking its encoded value from
    another account, and all inputs and repeats are scored in one job. All metrics are null unless
    both classes are present.
    """
    design = get_design(model)
    used_inputs = list(design.spans())
    accounts = design.encode(rows).select(KEY, "label", col("codes").alias("own"))
    pairs = materialize(_with_permuted_pairs(accounts, repeats, seed))
    roc_aucs = _permuted_roc_aucs(model, pairs).filter("roc_auc IS NOT NULL").collect()
    baseline = next(
        (row.roc_auc for row in roc_aucs if row.swapped == len(used_inputs)), None
    )

    def compute_auc_drop_stats(name: str) -> tuple[float | None, float | None]:
        if baseline is None:
            return None, None
        if name not in used_inputs:
            return 0.0, 0.0
        auc_drops = [
            baseline - row.roc_auc
            for row in roc_aucs
            if row.swapped == used_inputs.index(name)
        ]
        return statistics.fmean(auc_drops), statistics.pstdev(auc_drops)

    return create_local_dataframe(
        rows.sparkSession,
        [
            (name, baseline, *compute_auc_drop_stats(name))
            for name in get_input_columns(rows)
        ],
        "feature string, baseline_roc_auc double, mean_drop double, std_drop double",
    )


def driver_stability(
    forest: PipelineModel, rows: DataFrame, test_rows: DataFrame, top: int = 10
) -> DataFrame:
    """Score and rank a forest's inputs by three importance methods, flagging those in the `top` for all three.

    Impurity importance favours high-cardinality inputs, permutation importance underrates correlated
    inputs, and Shapley values split credit between them. A driver ranked highly by all three is not
    an artefact of any one method.
    """
    spark = rows.sparkSession
    inputs = get_input_columns(rows)
    spans = get_design(forest).spans()
    column_importances = forest.stages[-1].featureImportances.toArray().tolist()
    metrics = [
        {
            name: sum((column_importances[index] for index in spans.get(name, ())), 0.0)
            for name in inputs
        },
        *run_in_parallel(
            spark,
            lambda: dict(
                permutation_importance(forest, test_rows)
                .select("feature", "mean_drop")
                .collect()
            ),
            lambda: _mean_absolute_contributions(forest, rows),
        ),
    ]
    rankings = [
        [name for _, name in sorted((-metric[name], name) for name in inputs)]
        for metric in metrics
    ]

    def build_comparison_row(name: str) -> tuple:
        ranks = [ranking.index(name) + 1 for ranking in rankings]
        return name, *(metric[name] for metric in metrics), *ranks, max(ranks) <= top

    return create_local_dataframe(
        spark,
        map(build_comparison_row, inputs),
        "feature string, impurity_importance double, mean_drop double, mean_abs_contribution double, "
        "impurity_rank int, permutation_rank int, shapley_rank int, is_stable boolean",
    )


def _mean_absolute_contributions(
    forest: PipelineModel, rows: DataFrame
) -> dict[str, float]:
    return dict(
        forest_contributions(forest, rows)
        .groupBy("feature")
        .agg(avg(F.abs("contribution")))
        .collect()
    )
