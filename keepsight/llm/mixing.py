"""Mix sources to target weights using systematic sampling.

Each document occupies an interval in its source's cumulative sum of expected copies. After one
random offset per source, a document is sampled once for every integer in its interval. Its copy count
is therefore its expected count rounded down or up. Because documents are sorted by size, a source's
sampled word count differs from its target by less than the size of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from keepsight.core.ordering import with_running_totals
from keepsight.core.runtime import create_local_dataframe, materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.arithmetic import zero_if_null, sum_preceding
from keepsight.functions.names import named
from keepsight.llm.rows import compound_key, apply_row_selection
from keepsight.llm.texts import WORD_PATTERN, whole_text

# Decimal addition is exact, so the prefix sums don't depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(22, 12)"
_OFFSET_STEPS = 10**12


@dataclass(frozen=True)
class Mixture:
    """Configuration for a source mix. Sizes are in words.

    `weights` maps each source to its weight; unlisted sources are excluded. A sequence of weights is
    cycled over the sources in code point order, nulls last. A budget of `volume` times the corpus size
    is allocated by weight. Each source is capped at `max_epochs` times its own size. Any excess is
    redistributed to the other sources by weight, and dropped only when all have reached their cap.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and no weight, volume or limit may be negative."
            )


def plan_mix(
    documents: DataFrame,
    mixture: Mixture,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row's `doc_id`, `source`, `size`, per-source `source_size` and `target`, and `copies`.

    The result is deterministic for the given rows and seed. A null source is treated as a separate source.
    Null or empty text has size 0 and is sampled normally, but a source with no words contributes nothing.
    Ties in size are broken by a seeded hash. Duplicate rows and rows with null ids count as separate
    documents. Empty input returns an empty result. Other columns are ignored.
    """
    return _sample_copy_counts(
        documents, mixture, id_column, text_column, source_column
    ).drop("key")


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row by its `plan_mix` copy count, preserving all columns, including the id."""
    sampled_df = _sample_copy_counts(
        documents, mixture, id_column, text_column, source_column
    )
    selection_df = sampled_df.groupBy("key").agg(
        count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return apply_row_selection(
        documents, _row_key(id_column, text_column, source_column), selection_df
    )


def _row_key(id_column: str, text_column: str, source_column: str) -> Column:
    return compound_key(id_column, source_column, xxhash64(named(text_column)))


def _sample_copy_counts(
    documents: DataFrame,
    mixture: Mixture,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    sizes_df = materialize(
        documents.select(
            _row_key(id_column, text_column, source_column).alias("key"),
            named(source_column).cast("string").alias("source"),
            regexp_count(whole_text(text_column), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    targets_df = materialize(
        compute_source_targets(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")), mixture
        )
    )
    source_key = compound_key("source").alias("source_key")
    lookup_df = targets_df.select(source_key, "source_size", "target")
    joined_df = lookup_join(sizes_df.select("*", source_key), lookup_df, "source_key")

    expected_copies = zero_if_null(try_divide("target", "source_size")).cast(
        _COPIES_TYPE
    )
    expected_df = joined_df.withColumns(
        {"expected": expected_copies, "lot": xxhash64(lit(mixture.seed), "key")}
    )
    cumulative_df = with_running_totals(
        expected_df.drop("source_key"), ["source"], ["size", "lot", "key"], ["expected"]
    )

    offset = (
        pmod(xxhash64(lit(mixture.seed), "source"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    start = offset + col("expected_before")
    copies = (
        (floor(start + col("expected")) - floor(start)).cast("long").alias("copies")
    )
    return cumulative_df.select(
        "key",
        col("key.part_0").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        copies,
    )


def compute_source_targets(source_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add `weight` and the `target` word count to a DataFrame with one `source_size` per `source`.

    Uses water-filling: each target is the lesser of the source's cap and its weight times a common level.
    Sources reach their caps in order of size per weight. Assuming the first k are capped gives a candidate
    level for each k, and the true level is their maximum. The global windows process only one row per source.
    """
    weighted_df = _with_weights(source_sizes, mixture.weights)
    limit = when(
        col("weight") > 0, col("source_size") * float(mixture.max_epochs)
    ).otherwise(0.0)
    size_per_weight = try_divide("source_size", "weight")
    saturation_window = Window.orderBy(size_per_weight, "source")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * float(
        mixture.volume
    ) - sum_preceding("limit", saturation_window)
    remaining_weight = F.sum("weight").over(
        Window.orderBy(size_per_weight.desc(), desc("source"))
    )
    levels_df = weighted_df.withColumn("limit", limit).withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least("limit", col("weight") * F.max("level").over(full_window))
    return levels_df.select("source", "source_size", "weight", target.alias("target"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_dataframe(
            sources.sparkSession, rows, "name string, weight double"
        )
        return (
            sources.join(weights_df, col("source").eqNullSafe(col("name")), "left")
            .drop("name")
            .fillna(0, "weight")
        )
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight",
        get(lit([float(weight) for weight in weights]), source_index % len(weights)),
    )
