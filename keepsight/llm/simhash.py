"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated, then bucketed so that any two within the Hamming distance threshold share
a bucket (Manku et al., 2007). Each bucket is searched as a BK-tree. Skewed buckets are split into shards
of bounded size, whose trees are broadcast to the bucket's other shards, or shuffled if their measured
size is too large to broadcast. A pair of shards is skipped only if both are already known to be in the
same connected component, so connectivity is preserved. Tasks emit one edge per matched fingerprint
rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from keepsight.core.ordering import with_positions
from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.names import named
from keepsight.llm.bk_trees import build_bk_trees, search
from keepsight.llm.components import (
    find_connected_components,
    build_star_edges,
    union_components,
)
from keepsight.llm.rows import compound_key, apply_row_selection
from keepsight.llm.texts import chunk_by_size, make_text_udf, whole_text

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 1024

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_NODE_BATCH_SIZE = 32_768

# Bucket keys are widened until unrelated fingerprints produce buckets of about this size.
_TARGET_BUCKET_SIZE = 128
_MAX_BUCKETS_PER_FINGERPRINT = 128


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    for _ in range(0, len(words), _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id`
    is the smallest id in the connected component. Texts are never truncated. Null, empty and blank texts
    have fingerprint zero and are matched like any other. Duplicate rows are preserved. Rows with null ids
    are matched too, but `component_id` is null only if every id in the component is null.
    Empty input produces an empty result. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    components = _with_component_roots(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        max_distance,
    )
    component_ids = components.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = lookup_join(components, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Exact duplicates are also reduced to one row.
    """
    fingerprints = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    key_counts = fingerprints.groupBy("fingerprint", "doc_id", "key").agg(
        count("*").alias("rows")
    )
    candidate = struct(isnull("doc_id").alias("unnamed"), "key", "rows")
    components = _with_component_roots(
        key_counts.groupBy("fingerprint").agg(F.min(candidate).alias("first")),
        max_distance,
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    selection = representatives.select(
        "first.key", "first.rows", lit(1).alias("copies")
    )
    return apply_row_selection(documents, _row_key(id_column, text_column), selection)


def _row_key(id_column: str, text_column: str) -> Column:
    return compound_key(id_column, xxhash64(named(text_column)))


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    simhash_udf = make_text_udf(
        lambda: lambda texts: [fingerprint(text, shingle_words) for text in texts],
        "long",
    )
    return materialize(
        documents.select(
            named(id_column).alias("doc_id"),
            _row_key(id_column, text_column).alias("key"),
            simhash_udf(whole_text(text_column)).alias("fingerprint"),
        )
    )


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a `root` column with the smallest fingerprint in each distinct `fingerprint`'s connected component."""
    fingerprints = materialize(fingerprints)
    roots = find_connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return materialize(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` match under at least one mask.

    The bits are split into blocks, and each mask excludes `max_distance` blocks. Larger inputs use
    more blocks and therefore wider masks, which affects the cost of a search but not its result.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"The distance must be from 0 to {_BITS - 1} bits, not {max_distance}."
        )
    n_blocks = max_distance + 1
    while (
        n_fingerprints
        > _TARGET_BUCKET_SIZE * 2 ** (_BITS * (1 - max_distance / n_blocks))
        and comb(n_blocks + 1, max_distance) <= _MAX_BUCKETS_PER_FINGERPRINT
    ):
        n_blocks += 1
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(_BITS * n // n_blocks for n in range(n_blocks + 1))
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`high`, `low`) that give the same connected components as all pairs within `max_distance`.

    `fingerprints` is a materialized DataFrame of distinct `fingerprint` values.
    """
    masks = build_bucket_masks(fingerprints.count(), max_distance)
    bucket_keys = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    members = fingerprints.select("fingerprint", explode(bucket_keys).alias("bucket"))
    skewed_buckets = materialize(
        members.groupBy("bucket")
        .count()
        .filter(col("count") > shard_size)
        .select("bucket")
    )

    small_buckets = (
        lookup_join(members, skewed_buckets, "bucket", how="anti")
        .groupBy("bucket")
        .agg(_collect_nodes())
    )
    edges = _search(
        _materialize_trees(small_buckets.filter(size("nodes") > 1)),
        "nodes",
        max_distance,
    )
    if skewed_buckets.isEmpty():
        return edges
    skewed_members = materialize(
        lookup_join(members, skewed_buckets, "bucket", how="semi")
    )
    roots = find_connected_components(
        _find_neighbour_edges(skewed_members, max_distance, shard_size)
    )
    return edges.union(roots).union(
        _find_cross_component_edges(skewed_members, roots, max_distance, shard_size)
    )


def _find_neighbour_edges(
    skewed_members: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Find edges that connect most of a near-duplicate cluster, at a cost linear in its size.

    Sorting places similar fingerprints close together, and each bucket sorts by its own bit rotation.
    Each shard searches its own tree and the previous shard's tree.
    """
    shift_sql = "CAST(pmod(bucket, 64) AS INT)"
    rotated = expr(
        f"shiftleft(fingerprint, {shift_sql}) | shiftrightunsigned(fingerprint, -{shift_sql})"
    )
    shards = _build_shard_trees(skewed_members, rotated, shard_size)
    target_shard_ids = sequence(greatest(col("shard") - 1, lit(0)), "shard")
    return _search_target_shards(
        shards.withColumn("hosts", target_shard_ids), shards, max_distance
    )


def _find_cross_component_edges(
    skewed_members: DataFrame, roots: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Find the remaining edges between the partial components in `roots`.

    Each bucket is sorted by component. A shard searches every tree up to the one where its last
    component starts, since the trees between that one and the shard itself contain only that component.
    """
    with_roots = skewed_members.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    shards = _build_shard_trees(with_roots, coalesce("root", "fingerprint"), shard_size)
    component_starts = shards.groupBy("bucket", "last_rank").agg(
        F.min("shard").alias("beginning")
    )
    probe_shards = lookup_join(shards, component_starts, "bucket", "last_rank")
    return _search_target_shards(
        probe_shards.withColumn("hosts", sequence(lit(0), "beginning")),
        shards,
        max_distance,
    )


def _search_target_shards(
    probe_shards: DataFrame, shards: DataFrame, max_distance: int
) -> DataFrame:
    """Search for each probe shard's fingerprints in the target shards listed in its `hosts` column."""
    probe_shard_id = col("shard").alias("guest")
    # These rows are small but expensive to process, so set the partition count instead of deriving it from data size.
    n_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_pairs = probe_shards.select(
        "bucket", probe_shard_id, explode("hosts").alias("shard")
    )
    probes = shards.select("bucket", probe_shard_id, col("nodes").alias("probes"))
    pairs_with_probes = lookup_join(
        shard_pairs.repartition(n_partitions, *shard_pairs.columns),
        probes,
        "bucket",
        "guest",
    )
    return _search(
        lookup_join(pairs_with_probes, shards, "bucket", "shard"),
        "probes",
        max_distance,
    )


def _build_shard_trees(
    members: DataFrame, sort_key: Column, shard_size: int
) -> DataFrame:
    """Shard each `bucket` in `sort_key` order and build one tree per `shard`, with its maximum key as `last_rank`."""
    ranked = members.select("bucket", "fingerprint", sort_key.alias("rank"))
    shard = floor(col("position") / shard_size).alias("shard")
    by_shard = with_positions(ranked, ["bucket"], ["rank", "fingerprint"]).groupBy(
        "bucket", shard
    )
    return _materialize_trees(
        by_shard.agg(_collect_nodes(), F.max("rank").alias("last_rank"))
    )


def _collect_nodes() -> Column:
    return sort_array(collect_set("fingerprint")).alias("nodes")


def _materialize_trees(shards: DataFrame) -> DataFrame:
    """Build and materialize one BK-tree per row, adding `parents` as indices into the row's `nodes`."""

    @arrow_udf("array<int>")
    def compute_parent_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for trees in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_by_size(batch.value_lengths(), _NODE_BATCH_SIZE)
        ):
            sizes, offsets = _get_lengths_and_offsets(trees)
            roots = np.repeat(offsets[:-1], sizes)
            parents = build_bk_trees(trees.flatten().to_numpy(), roots) - roots
            yield pa.ListArray.from_arrays(offsets, parents.astype(np.int32))

    return materialize(shards.withColumn("parents", compute_parent_indices("nodes")))


def _search(trees: DataFrame, probe_column: str, max_distance: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                batch["nodes"].value_lengths(), _NODE_BATCH_SIZE
            ):
                yield _find_spanning_edges(batch[chunk], max_distance)

    return trees.select(
        "nodes", "parents", col(probe_column).alias("probes")
    ).mapInArrow(find_edges, "high long, low long")


def _get_lengths_and_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and their offsets into the flattened values."""
    offsets = lists.offsets.to_numpy()
    return np.diff(offsets), offsets - offsets[0]


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Search each row's tree for its probes and connect each fingerprint to the smallest in its component."""
    nodes, parents, probes = (
        batch[name].flatten().to_numpy() for name in ("nodes", "parents", "probes")
    )
    sizes, offsets = _get_lengths_and_offsets(batch["nodes"])
    roots = offsets[:-1].astype(np.int64)
    probe_roots = np.repeat(roots, _get_lengths_and_offsets(batch["probes"])[0])

    values, inverse_indices = np.unique(
        np.concatenate([nodes, probes]), return_inverse=True
    )
    labels = np.arange(len(values))
    for probe, node in search(
        nodes, parents + np.repeat(roots, sizes), probes, probe_roots, max_distance
    ):
        union_components(
            labels, inverse_indices[len(nodes) + probe], inverse_indices[node]
        )
    return build_star_edges(values, labels)
