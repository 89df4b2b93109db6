"""Skew-aware joins for tables dominated by a single account or subscription.

Adaptive query execution (AQE) can split a skewed join, but skips this when an aggregation on the same
key follows. That is the usual case here, so hot keys are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from keepsight.core.runtime import (
    get_broadcast_threshold,
    materialize,
    estimate_source_bytes,
)

# Minimum share of rows for a key to count as hot, which caps the number of hot keys at 500.
HOT_KEY_THRESHOLD = 0.002

# Lookups up to this multiple of the broadcast threshold use a shuffle hash join to avoid sorting the fact table.
_HASH_JOIN_FACTOR = 16

_SAMPLE_BYTES = 2 * 1024**2
_MIN_SAMPLE_FRACTION = 1e-4
_SALT = "_salt"

# Maximum Bloom filter size in 64-bit words. Exceeding its key capacity only raises the false positive rate.
_MAX_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 4

_MAX_CACHED_SAMPLES = 1000
_hot_key_cache: dict[tuple[int, int], dict[int, float]] = {}


def estimate_hot_key_shares(
    fact_df: DataFrame, join_keys: Sequence[str]
) -> dict[int, float]:
    """Map the hash of each hot key to its share of rows, estimated from a sample.

    Estimates are cached, so joins on the same input and keys share one sample. They only
    affect partitioning, never the join result.
    """
    hashes = fact_df.select(xxhash64(*join_keys).alias("key_hash"))
    cache_key = (
        hashes._jdf.queryExecution().optimizedPlan().semanticHash(),
        estimate_source_bytes(fact_df),
    )
    shares = _hot_key_cache.get(cache_key)
    if shares is None:
        if len(_hot_key_cache) >= _MAX_CACHED_SAMPLES:
            _hot_key_cache.clear()
        shares = _hot_key_cache[cache_key] = _sampled_shares(hashes)
    return shares


def _sampled_shares(hashes: DataFrame) -> dict[int, float]:
    fraction = _SAMPLE_BYTES / max(estimate_source_bytes(hashes), _SAMPLE_BYTES)
    counts_df = (
        hashes.sample(max(fraction, _MIN_SAMPLE_FRACTION), seed=0)
        .rollup("key_hash")
        .count()
    )
    top_counts = dict(
        counts_df.orderBy(desc("count")).limit(int(1 / HOT_KEY_THRESHOLD) + 1).collect()
    )
    sample_size = top_counts.pop(None, 0)
    return {
        key_hash: count / sample_size
        for key_hash, count in top_counts.items()
        if count >= HOT_KEY_THRESHOLD * sample_size
    }


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_key_shares: dict[int, float],
) -> DataFrame:
    """Join with each hot key salted in proportion to its share of rows, replicating its lookup rows per salt."""
    if not hot_key_shares:
        return fact_df.join(lookup_df, list(join_keys), how)
    partition_count = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    map_entries = ", ".join(
        f"{key_hash}L, {2 + int(8 * partition_count * share)}"
        for key_hash, share in hot_key_shares.items()
    )
    key_hash = xxhash64(
        *(col(key).try_cast(fact_df.schema[key].dataType) for key in join_keys)
    )
    salt_count = coalesce(try_element_at(expr(f"map({map_entries})"), key_hash), lit(1))
    # Salting by input partition id spreads even exact duplicates and is stable across task retries.
    salted_df = fact_df.withColumn(_SALT, pmod(spark_partition_id(), salt_count))
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key (inner, left, semi or anti).

    The lookup is broadcast if its source tables are small enough. Otherwise both sides are
    shuffled, with hot keys salted.
    """
    hot_key_shares = (
        {} if _can_broadcast(lookup_df) else estimate_hot_key_shares(fact_df, join_keys)
    )
    return salted_join(
        fact_df, _with_join_hint(lookup_df), join_keys, how, hot_key_shares
    )


def filter_by_key(
    rows: DataFrame, key: str, stored_keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Filter `rows` with a semi or anti join against the keys of a materialized table.

    Skips the hot key detection scan, so use it for results that are written out directly. With no
    downstream operators, AQE handles the skew on its own.
    """
    return rows.join(_with_join_hint(stored_keys.select(key)), key, how)


def filter_by_sparse_keys(
    rows: DataFrame, key: str, stored_keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Apply `filter_by_key` to a materialized table with a low match rate, shuffling only candidate matches.

    With 'anti', this requires a second scan of `rows`.
    """
    if not _needs_bloom_filter(rows, key, stored_keys):
        return filter_by_key(rows, key, stored_keys, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, key, stored_keys)
    filtered_df = filter_by_key(candidates_df, key, stored_keys, how)
    return filtered_df.unionByName(unmatched_df) if how == "anti" else filtered_df


def prefilter_by_key(rows: DataFrame, key: str, stored_keys: DataFrame) -> DataFrame:
    """Filter `rows` to the keys of a materialized table, leaving any false positives for a later join to remove.

    `rows` is shuffled only if broadcast joins are disabled or the key types differ.
    """
    if not _needs_bloom_filter(rows, key, stored_keys):
        return filter_by_key(rows, key, stored_keys)
    return _split_by_bloom_filter(rows, key, stored_keys)[0]


def _needs_bloom_filter(rows: DataFrame, key: str, stored_keys: DataFrame) -> bool:
    """Return whether a Bloom filter can replace a key set that is too large to broadcast.

    The key types must match, since different types hash differently.
    """
    types_match = rows.select(key).dtypes == stored_keys.select(key).dtypes
    return (
        types_match
        and get_broadcast_threshold(rows.sparkSession) >= 0
        and not _can_broadcast(stored_keys)
    )


def _split_by_bloom_filter(
    rows: DataFrame, key: str, stored_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidate matches and definite non-matches using a broadcast Bloom filter of the keys."""
    word_count = min(stored_keys.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(key), lit(word_count))

    def hash_to_bit(seed: int) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(F.hash(key, lit(seed)), lit(64))
        )

    bitmask = hash_to_bit(0).bitwiseOR(hash_to_bit(1)).bitwiseOR(hash_to_bit(2))
    bloom_df = stored_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def prune_lookup(lookup_df: DataFrame, key: str, fact_df: DataFrame) -> DataFrame:
    """Prune a large lookup table to the keys in `fact_df`, so joining a few fact rows doesn't shuffle all of it."""
    if _can_broadcast(lookup_df):
        return lookup_df
    return materialize(
        filter_by_key(lookup_df, key, materialize(fact_df.select(key).distinct()))
    )


def _can_broadcast(lookup_df: DataFrame) -> bool:
    return estimate_source_bytes(lookup_df) <= get_broadcast_threshold(
        lookup_df.sparkSession
    )


def _with_join_hint(lookup_df: DataFrame) -> DataFrame:
    size_bytes = estimate_source_bytes(lookup_df)
    threshold = get_broadcast_threshold(lookup_df.sparkSession)
    if size_bytes <= threshold:
        return broadcast(lookup_df)
    return (
        lookup_df.hint("shuffle_hash")
        if size_bytes <= threshold * _HASH_JOIN_FACTOR
        else lookup_df
    )
