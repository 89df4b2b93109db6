"""Exact ROC AUC for many series of scores, such as hundreds of variants of one test set.

Shuffling and sorting one row per case would cost far more than scoring, so tasks pack their cases into
one array per series, label and score band. Each band is ranked independently and reduced to counts.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from keepsight.functions.arithmetic import sum_preceding

PACKED_CASES_SCHEMA = (
    "series bigint, band bigint, label bigint, scores array<double>, counts array<int>"
)

_CASES_PER_BAND = 100_000


def compute_band_edges(reference_df: DataFrame) -> np.ndarray:
    """Compute score quantiles that split a representative series into task-sized bands. They never affect the AUC."""
    num_bands = math.ceil(reference_df.count() / _CASES_PER_BAND)
    probabilities = [band / num_bands for band in range(1, num_bands)]
    return np.unique(
        reference_df.approxQuantile("score", probabilities, 0.1 / num_bands)
        if probabilities
        else []
    )


def pack_cases(
    series: int, label: int, scores: np.ndarray, band_edges: np.ndarray
) -> pa.RecordBatch:
    """Pack scores for one series and label into a `PACKED_CASES_SCHEMA` batch of distinct scores and their counts."""
    distinct_scores, counts = np.unique(scores, return_counts=True)
    bands, band_starts = np.unique(
        np.searchsorted(band_edges, distinct_scores), return_index=True
    )
    offsets = pa.array(np.append(band_starts, len(distinct_scores)), pa.int32())
    return pa.record_batch(
        {
            "series": np.full_like(bands, series),
            "band": bands,
            "label": np.full_like(bands, label),
            "scores": pa.ListArray.from_arrays(offsets, distinct_scores),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _count_concordant_pairs(band: pa.Table) -> pa.Table:
    """Count a band's positives, negatives and concordant pairs (the positive scores higher). Ties count as 0.5."""

    def get_sorted_score_counts(label: int) -> tuple[np.ndarray, np.ndarray]:
        label_rows = band.filter(pc.equal(band["label"], label))
        scores, counts = (
            pc.list_flatten(label_rows[name]).to_numpy()
            for name in ("scores", "counts")
        )
        order = np.argsort(scores)
        return scores[order], counts[order].astype(float)

    (negative_scores, negatives), (positive_scores, positives) = (
        get_sorted_score_counts(0),
        get_sorted_score_counts(1),
    )
    cumulative_negatives = np.append(0, np.cumsum(negatives))
    num_below, num_at_or_below = (
        cumulative_negatives[np.searchsorted(negative_scores, positive_scores, side)]
        for side in ("left", "right")
    )
    counts_by_column = {
        "positives": positives,
        "negatives": negatives,
        "ordered_pairs": positives * (num_below + num_at_or_below) / 2,
    }
    group_key = band.select(["series", "band"]).slice(0, 1).to_pydict()
    return pa.table(
        group_key | {name: [values.sum()] for name, values in counts_by_column.items()}
    )


def compute_packed_roc_auc(packed_df: DataFrame) -> DataFrame:
    """Compute `roc_auc` per `series` from `PACKED_CASES_SCHEMA` rows. The result matches `compute_ranking_metrics`."""
    band_counts_df = packed_df.groupBy("series", "band").applyInArrow(
        _count_concordant_pairs,
        "series bigint, band bigint, positives double, negatives double, ordered_pairs double",
    )
    lower_band_negatives = sum_preceding(
        "negatives", Window.partitionBy("series").orderBy("band")
    )
    pair_counts_df = band_counts_df.withColumn(
        "ordered_pairs", col("ordered_pairs") + col("positives") * lower_band_negatives
    )
    roc_auc = try_divide(
        F.sum("ordered_pairs"), F.sum("positives") * F.sum("negatives")
    )
    return pair_counts_df.groupBy("series").agg(roc_auc.alias("roc_auc"))
