"""Filter documents with fixed rules and per-group outlier detection, using only DataFrame operations.

Statistics are computed once per text. Documents that pass the fixed rules are compared with others of
the same language and source, by Mahalanobis distance under a robust mean and covariance estimate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.arithmetic import per_unit
from keepsight.functions.names import named
from keepsight.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from keepsight.llm.rows import compound_key, let
from keepsight.llm.texts import WORD_PATTERN, whole_text

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Smoothing terms added to the repetition ratio denominators, since one repeat in a short text is weak evidence.
_PRIOR_LINES = 4
_PRIOR_WORDS = 40


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and settings for outlier detection.

    A document's feature vector is log(1 + x) of its characters per word, symbols per word, duplicate line
    ratio and repeated word ratio. Length is excluded because a long text is not lower quality.
    Most good documents have no symbols or repetition, so `min_spreads` sets a floor on the spread of
    each feature. With the defaults, about one symbol in eight words, or a third of the lines
    duplicated, is enough to flag an outlier. `confidence` is the chi-square quantile used as the cutoff.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    confidence: float = 0.9999
    min_spreads: tuple[float, float, float, float] = (0.04, 0.025, 0.06, 0.06)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (lines containing
    a word), `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words covered by an
    8-gram that occurs more than once).
    """

    def build_counts(words: Column, lines: Column) -> Column:
        statistics = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": when(
                _may_have_repeated_windows(words), _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in statistics.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Return each input row's `doc_id`, `text_statistics` fields, `base_failed`, `distance` and `kept`.

    A document that fails a fixed rule is rejected, has a null distance, and is excluded from the estimates.
    This includes null and empty texts. All other documents contribute without truncation, as does each
    duplicate row. A null language or source is a distinct group value. Groups with one document, or only
    identical documents, have no outliers. Empty input returns an empty result. Other columns are ignored.
    """
    rules = rules or QualityRules()
    stats_df = materialize(
        documents.select(
            named(id_column).alias("doc_id"),
            compound_key(*group_columns).alias("group"),
            inline(array(text_statistics(whole_text(text_column)))),
        )
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    rates = (
        per_unit("word_chars", n_words),
        per_unit("n_symbols", n_words),
        per_unit("n_dup_lines", col("n_lines") + _PRIOR_LINES),
        per_unit("n_repeat_words", n_words + _PRIOR_WORDS),
    )
    features_df = stats_df.withColumns(
        {"base_failed": base_failed, "vector": array(*map(log1p, rates))}
    )

    passing_df = features_df.filter(~col("base_failed")).select("group", "vector")
    estimates_df = fit_robust_covariance(passing_df, rules.min_spreads, rules.support)

    dimensions = len(rules.min_spreads)
    distance = when(~col("base_failed"), sqrt(squared_mahalanobis_distance(dimensions)))
    is_inlier = (
        col("distance") <= chi_square_quantile(rules.confidence, dimensions) ** 0.5
    )
    scored_df = lookup_join(features_df, estimates_df, "group", how="left").withColumn(
        "distance", distance
    )
    return scored_df.withColumn("kept", coalesce(is_inlier, lit(False))).drop(
        "vector", *estimates_df.columns
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _may_have_repeated_windows(words: Column) -> Column:
    """Check cheaply for duplicate n-gram hashes, so most texts skip the exact count. Has no false negatives."""

    def double_hash_width(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda values: zip_with(
                values, F.slice(values, width + 1, size(values)), _hash_pair
            ),
        )

    hashes, width = words, 1
    while 2 * width <= REPEAT_WINDOW:
        hashes, width = double_hash_width(hashes, width), 2 * width
    return (size(words) > REPEAT_WINDOW) & (let(hashes, _count_duplicates) > 0)


def _hash_pair(first: Column, second: Column) -> Column:
    return xxhash64(first, second)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Each repeated n-gram is counted only up to the start of the
    next one, so overlapping words count once.
    """

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                get(ngrams, index - 1)["text"], get(ngrams, index + 1)["text"]
            )

        return sort_array(F.filter(ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, ngram_size),
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    ngram_size = lit(REPEAT_WINDOW)
    all_ngrams = transform(
        sequence(lit(1), size(words) - REPEAT_WINDOW + 1), build_ngram
    )
    return let(let(sort_array(all_ngrams), find_repeated_starts), count_covered_words)
