"""Poisson bootstrap confidence intervals for test F1 and ROC AUC.

Sampling n cases with replacement selects each approximately Poisson(1) times, so each case's weight
can be derived independently from a hash. Cases are sorted once, and each batch is then
aggregated into three blocks per resample, so resamples are never materialized or shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, percentile, when, xxhash64

from keepsight.core.runtime import estimate_heavy_task_count, materialize
from keepsight.core.skew import lookup_join
from keepsight.evaluation.comparison import held_out, filter_test_split, tune_thresholds
from keepsight.functions.arithmetic import sum_preceding

# Partial aggregates for a block of adjacent scores. `lead` is concordant pairs minus discordant pairs.
_BLOCK_SUMS = ("positives", "negatives", "lead", "tp", "fp")
_BLOCK_SCHEMA = "model_name string, resample int, " + ", ".join(
    f"{n} double" for n in ("top_score", *_BLOCK_SUMS)
)
_RESAMPLE_BATCH_SIZE = 8
_DRAW_BITS = 16


def _build_poisson_table() -> np.ndarray:
    """Build an inverse CDF lookup table mapping uniform 16-bit integers to Poisson(1) samples."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(
        cdf, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    ).astype(np.int8)


def _compute_resample_weights(
    case_seeds: np.ndarray, resample_ids: np.ndarray, poisson_table: np.ndarray
) -> np.ndarray:
    """Return bootstrap weights with shape (resamples, cases). Resample 0 is the original sample."""
    # The increment and multipliers come from the SplitMix64 generator.
    state = case_seeds + resample_ids.astype(np.uint64)[:, None] * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    weights = poisson_table[(state >> np.uint64(64 - _DRAW_BITS)).view(np.int64)]
    weights[resample_ids == 0] = 1
    return weights


def _shoelace_terms(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Return twice the signed area between the origin and each segment of a cumulative count curve."""
    return positives[:, :-1] * negatives[:, 1:] - positives[:, 1:] * negatives[:, :-1]


def _aggregate_score_blocks(
    cases_pdf: pd.DataFrame, resample_count: int, poisson_table: np.ndarray
) -> pd.DataFrame:
    """Aggregate one model's cases, sorted by descending score, into blocks for each resample.

    Ties on the first and last scores may span adjacent batches, so each gets its own block.
    A block's `lead` is twice the area between its section of the ROC curve and that section's chord.
    """
    scores = cases_pdf["score"].to_numpy()
    labels = cases_pdf["label"].to_numpy(np.int8)
    case_seeds = cases_pdf["lot"].to_numpy().view(np.uint64)
    score_edges = np.flatnonzero(np.diff(scores, prepend=np.inf, append=-np.inf))
    block_edge_indices = np.unique([0, 1, len(score_edges) - 2, len(score_edges) - 1])
    block_edges = score_edges[block_edge_indices]
    flagged_edges = block_edges.clip(max=cases_pdf["is_flagged"].sum())

    resample_ids = np.arange(resample_count + 1)
    block_sums = []
    for resample_batch in np.array_split(
        resample_ids, math.ceil(len(resample_ids) / _RESAMPLE_BATCH_SIZE)
    ):
        weights = _compute_resample_weights(case_seeds, resample_batch, poisson_table)
        cumulative_counts = np.pad(
            [weights * labels, weights * (1 - labels)], [(0, 0), (0, 0), (1, 0)]
        ).cumsum(axis=2)
        curve_area = np.add.reduceat(
            _shoelace_terms(*cumulative_counts.take(score_edges, axis=2)),
            block_edge_indices[:-1],
            axis=1,
        )
        net_concordant_pairs = curve_area - _shoelace_terms(
            *cumulative_counts[:, :, block_edges]
        )
        class_counts = np.diff(cumulative_counts[:, :, block_edges])
        flagged_counts = np.diff(cumulative_counts[:, :, flagged_edges])
        block_sums.append(
            np.reshape(
                [*class_counts, net_concordant_pairs, *flagged_counts],
                (len(_BLOCK_SUMS), -1),
            )
        )
    return pd.DataFrame(
        np.hstack(block_sums).T, columns=_BLOCK_SUMS, dtype=float
    ).assign(
        model_name=cases_pdf["model_name"].iloc[0],
        resample=np.repeat(resample_ids, len(block_edges) - 1),
        top_score=np.tile(scores[block_edges[:-1]], len(resample_ids)),
    )


def compute_resampled_metrics(cases_df: DataFrame, resample_count: int) -> DataFrame:
    """Compute `f1` and `roc_auc` for each model and `resample` that contains both classes.

    `cases_df` must include `lot` (the per-case random seed) and `is_flagged` (predicted positive).
    """

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        poisson_table = _build_poisson_table()
        for batch in batches:
            for _, cases_pdf in batch.groupby("model_name", sort=False):
                yield _aggregate_score_blocks(cases_pdf, resample_count, poisson_table)

    order_by = ["model_name", desc("score"), "lot"]
    projected_df = cases_df.select("model_name", "score", "label", "lot", "is_flagged")
    sorted_df = projected_df.repartitionByRange(
        estimate_heavy_task_count(cases_df), *order_by
    ).sortWithinPartitions(*order_by)
    blocks_df = (
        sorted_df.mapInPandas(aggregate_batches, _BLOCK_SCHEMA)
        .groupBy("model_name", "resample", "top_score")
        .agg(*(F.sum(name).alias(name) for name in _BLOCK_SUMS))
    )
    score_window = Window.partitionBy("model_name", "resample").orderBy(
        desc("top_score")
    )
    concordant_pairs = col("negatives") * sum_preceding("positives", score_window)
    discordant_pairs = col("positives") * sum_preceding("negatives", score_window)
    return (
        blocks_df.withColumn("lead", col("lead") + concordant_pairs - discordant_pairs)
        .groupBy("model_name", "resample")
        .agg(*(F.sum(name).alias(name) for name in _BLOCK_SUMS))
        .where("positives > 0 AND negatives > 0")
        .selectExpr(
            "model_name",
            "resample",
            "2 * tp / (tp + fp + positives) AS f1",
            "(1 + lead / (positives * negatives)) / 2 AS roc_auc",
        )
    )


def compute_bootstrap_intervals(
    cases_df: DataFrame,
    case_id: str,
    resample_count: int = 500,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute percentile intervals for each model's test F1 (at its tuned threshold) and test ROC AUC.

    `case_id` must be unique within a model and, together with `seed`, determines the resample weights.
    Models with no validation cases, or without both classes in the test split, are omitted.
    """
    cases_df = held_out(cases_df, case_id)
    predictions_df = lookup_join(
        filter_test_split(cases_df),
        materialize(tune_thresholds(cases_df)),
        "model_name",
    ).withColumns(
        {
            "lot": xxhash64(lit(seed), case_id),
            "is_flagged": col("score") >= col("threshold"),
        }
    )
    is_original = col("resample") == 0
    tail_probability = (1 - confidence) / 2
    bounds = percentile(
        when(~is_original, col("value")), [tail_probability, 1 - tail_probability]
    )
    return (
        compute_resampled_metrics(predictions_df, resample_count)
        .unpivot(["model_name", "resample"], ["f1", "roc_auc"], "metric", "value")
        .groupBy("model_name", "metric")
        .agg(
            F.max(when(is_original, col("value"))).alias("point_value"),
            bounds[0].alias("lower_bound"),
            bounds[1].alias("upper_bound"),
            lit(resample_count).alias("resample_count"),
        )
    )
