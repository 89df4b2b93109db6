"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit-length TF-IDF vector of hashed character n-grams. Spherical k-means fits
several centroids per language, so a language can span scripts and registers. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.
Short texts have low similarity to every centroid, so the threshold depends on text length.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    log2,
    row_number,
    shiftrightunsigned,
    size,
    xxhash64,
)

from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.names import named
from keepsight.llm.rows import with_struct_fields
from keepsight.llm.texts import make_text_udf, whole_text

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_LONGEST_NGRAM = 3
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)
_CODE_POINTS = 0x110000

_MIN_TEXTS_PER_CENTROID = 10
_MAX_CLUSTERING_STEPS = 10
_LENGTH_BANDS = 8


class LanguageModel(NamedTuple):
    """A fitted model. `centroids` has one column per centroid, and `owners` maps each to an index in `languages`.

    For each language, `typical` holds text lengths and the median cosine similarity of its training texts at each.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: list[int]
    typical: list[tuple[list[float], list[float]]]


def fit_language_model(
    documents: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_texts_per_language: int = 1000,
    max_model_bytes: int = 512 * 1024**2,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on up to `max_texts_per_language` untruncated texts per language, sampled by hash.

    Rows with a null language or no letters are ignored, and texts are deduplicated. With no usable
    rows, the model has no languages. Texts stay on the executors, where each language is clustered
    in its own task. Each centroid uses 256 KiB. If the total could exceed `max_model_bytes`, a
    ValueError is raised before any centroid is collected; languages are never dropped to fit.
    """
    labelled_df = documents.select(
        named(language_column).cast("string").alias("lang"),
        named(text_column).alias("text"),
    )
    sample_df = materialize(
        _sample_ngram_counts(labelled_df.dropna(), max_texts_per_language)
    )
    sample_size, n_languages = sample_df.agg(count("*"), count_distinct("lang")).first()
    if (
        n_languages * centroids_per_language * _BUCKETS * np.float32().nbytes
        > max_model_bytes
    ):
        raise ValueError(
            f"The centroids of {n_languages} languages could exceed max_model_bytes={max_model_bytes}."
        )

    bucket_counts = (
        sample_df.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(_BUCKETS)
    doc_frequencies[bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "count"
    ].to_numpy()
    idf = (1 + np.log((1 + sample_size) / (1 + doc_frequencies))).astype(np.float32)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        return _cluster_language(
            texts.sort_by("text_hash"), idf, centroids_per_language
        )

    schema = (
        "lang string, centroids binary, lengths array<double>, cosines array<double>"
    )
    fitted_rows = sorted(
        sample_df.groupBy("lang").applyInArrow(fit_centroids, schema).collect()
    )
    centroids = [
        np.frombuffer(row.centroids, np.float32).reshape(-1, _BUCKETS)
        for row in fitted_rows
    ]
    return LanguageModel(
        languages=[row.lang for row in fitted_rows],
        idf=idf,
        centroids=np.ascontiguousarray(
            np.vstack([np.empty((0, _BUCKETS), np.float32), *centroids]).T
        ),
        owners=[
            lang_index
            for lang_index, lang_centroids in enumerate(centroids)
            for _ in lang_centroids
        ],
        typical=[(row.lengths, row.cosines) for row in fitted_rows],
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_relative_cosine: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the columns `lang_pred`, `score` (cosine similarity) and `rejected`.

    A text is rejected if its score is below `min_relative_cosine` times the expected score for its
    language and length. Rejected texts still report the nearest language. A text that is null or has no
    letters is rejected as `und` with score 0, as is every text if the model has no languages. Texts are never
    truncated. Ties go to the language that sorts first. Rows are scored independently with no shuffle,
    so duplicate rows get the same result and empty input returns an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def make_batch_predictor() -> Callable[[list[str]], list[tuple]]:
        languages, idf, centroids, lang_indices, calibration_curves = (
            broadcast_model.value
        )
        count_ngrams = _make_ngram_counter()

        def predict(text: str) -> tuple[str, float, bool]:
            buckets, counts = count_ngrams(text)
            if not (len(buckets) and languages):
                return UNDETERMINED, 0.0, True
            cosines = _unit_tfidf_vector(buckets, counts, idf) @ centroids.take(
                buckets, axis=0
            )
            nearest = cosines.argmax()
            cosine = min(float(cosines[nearest]), 1.0)
            lang_index = lang_indices[nearest]
            expected_cosine = np.interp(
                _sqrt_ngram_count(counts), *calibration_curves[lang_index]
            )
            return (
                languages[lang_index],
                cosine,
                bool(cosine < min_relative_cosine * expected_cosine),
            )

        return lambda texts: [predict(text) for text in texts]

    predict_udf = make_text_udf(
        make_batch_predictor,
        "struct<lang_pred: string, score: double, rejected: boolean>",
    )
    return with_struct_fields(documents, predict_udf(whole_text(text_column)))


def _make_ngram_counter() -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns a text's n-gram buckets and counts, both empty if the text has no letters."""
    code_points = np.arange(_CODE_POINTS, dtype="<u4")
    letter_or_zero = code_points * np.strings.isalpha(code_points.view("<U1"))

    def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = letter_or_zero.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        )
        # Collapse each run of non-letters to a single zero.
        codes = codes[np.concatenate(([True], (codes[1:] | codes[:-1]) != 0))]
        hashes = codes * _GOLDEN_RATIO_MULTIPLIER
        bucket_arrays = []
        for offset in range(1, _LONGEST_NGRAM):
            hashes = (~hashes[:-1] ^ codes[offset:]) * _GOLDEN_RATIO_MULTIPLIER
            bucket_arrays.append(hashes >> (32 - _BUCKET_BITS))
        buckets, counts = np.unique(np.concatenate(bucket_arrays), return_counts=True)
        return buckets.astype(np.int32), counts

    return count_ngrams


def _unit_tfidf_vector(
    buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return weights / np.sqrt(weights @ weights)


def _sqrt_ngram_count(counts: np.ndarray) -> float:
    """Return the square root of the n-gram count. A short text's cosine similarity is proportional to it."""
    return float(counts.sum()) ** 0.5


def _letter_pattern() -> str:
    """Build a regex matching exactly the letters used in n-grams, including those newer than the JVM's Unicode tables."""
    is_letter = np.strings.isalpha(np.arange(_CODE_POINTS, dtype="<u4").view("<U1"))
    spans = np.flatnonzero(np.diff(is_letter)).reshape(-1, 2)
    letters = "".join(rf"\x{{{before + 1:x}}}-\x{{{last:x}}}" for before, last in spans)
    return rf"(?=[\p{{L}}\p{{Cn}}])[{letters}]"


def _compute_hash_cutoffs(hashed_df: DataFrame, limit: int) -> DataFrame:
    """Compute a `cutoff` per language that keeps at least `limit` distinct hashes, or all if there are fewer.

    Hashes are counted in bins that double in width, so a cutoff may keep up to about twice `limit`.
    """
    distinct_df = hashed_df.select("lang", "text_hash").distinct()
    bins = distinct_df.groupBy("lang", floor(log2("text_hash")).alias("band"))
    histogram_df = bins.agg(
        count("*").alias("texts"), F.max("text_hash").alias("highest")
    )
    preceding_count = F.sum("texts").over(
        Window.partitionBy("lang").orderBy("highest")
    ) - col("texts")
    selected_bins_df = histogram_df.withColumn("below", preceding_count).filter(
        col("below") < limit
    )
    return selected_bins_df.groupBy("lang").agg(F.max("highest").alias("cutoff"))


def _sample_ngram_counts(labelled_df: DataFrame, limit: int) -> DataFrame:
    """Return n-gram `buckets` and `counts` for the `limit` texts with the lowest hashes in each language."""
    with_letters_df = labelled_df.filter(whole_text("text").rlike(_letter_pattern()))
    hashed_df = with_letters_df.withColumn(
        "text_hash", shiftrightunsigned(xxhash64("text"), 1)
    )
    # Prefilter by hash to avoid counting n-grams for, and sorting, every text of a large language.
    cutoffs_df = materialize(_compute_hash_cutoffs(hashed_df, limit))
    candidates_df = lookup_join(hashed_df, cutoffs_df, "lang").filter(
        col("text_hash") <= col("cutoff")
    )
    distinct_df = candidates_df.dropDuplicates(["lang", "text_hash"])

    def make_batch_counter() -> Callable[[list[str]], list[tuple]]:
        count_ngrams = _make_ngram_counter()
        return lambda texts: [count_ngrams(text) for text in texts]

    ngrams_udf = make_text_udf(
        make_batch_counter, "struct<buckets: array<int>, counts: array<long>>"
    ).asNondeterministic()
    ngrams_df = (
        with_struct_fields(distinct_df, ngrams_udf(whole_text("text")))
        .drop("text")
        .filter(size("buckets") > 0)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("text_hash"))
    return ngrams_df.withColumn("rank", rank).filter(col("rank") <= limit).drop("rank")


def _cluster_language(texts: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    """Return one row with a language's centroids and its median cosine similarity by text length."""
    ngram_counts = zip(
        texts["buckets"].to_numpy(), texts["counts"].to_numpy(), strict=True
    )
    vectors = [
        (buckets, _unit_tfidf_vector(buckets, counts, idf))
        for buckets, counts in ngram_counts
    ]
    centroids, cosines = _spherical_k_means(
        vectors, min(max_centroids, len(vectors) // _MIN_TEXTS_PER_CENTROID) or 1
    )

    lengths = np.array(
        [_sqrt_ngram_count(counts) for counts in texts["counts"].to_numpy()]
    )
    length_bins = np.array_split(
        np.argsort(lengths),
        min(_LENGTH_BANDS, len(vectors) // _MIN_TEXTS_PER_CENTROID) or 1,
    )
    return pa.table(
        {
            "lang": texts["lang"][:1],
            "centroids": [centroids.tobytes()],
            "lengths": [
                [0.0, *(float(np.median(lengths[indices])) for indices in length_bins)]
            ],
            "cosines": [
                [0.0, *(float(np.median(cosines[indices])) for indices in length_bins)]
            ],
        }
    )


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster sparse unit vectors given in random order. Return unit centroids and each vector's highest cosine."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_MAX_CLUSTERING_STEPS):
        sums = np.zeros((n_clusters, _BUCKETS), np.float32)
        for cluster, (buckets, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, buckets] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cosines = np.array(
            [centroids.take(buckets, axis=1) @ weights for buckets, weights in vectors]
        )
        assignments, previous_assignments = cosines.argmax(axis=1), assignments
        if np.array_equal(assignments, previous_assignments):
            break
    return centroids, cosines.max(axis=1)
