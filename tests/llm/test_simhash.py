import random

import numpy as np
import pytest
import xxhash

from keepsight.core.runtime import create_local_dataframe, materialize
from keepsight.llm import bk_trees, simhash
from keepsight.llm.components import find_connected_components
from keepsight.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    make_document_rows,
    prose,
    canonicalize_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import plan_of

ORIGINAL_TEXT = prose("original", 1500)
NEAR_DUPLICATE_CORPUS = [
    prose(1),
    ORIGINAL_TEXT,
    ORIGINAL_TEXT.upper(),
    ORIGINAL_TEXT + " and more",
    ORIGINAL_TEXT.replace(" ", "\t "),
    prose(2),
]


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def flip_random_bits(rng, value, n_bits):
    value ^= sum(1 << bit for bit in rng.sample(range(64), n_bits))
    return (value + 2**63) % 2**64 - 2**63


def make_clustered_fingerprints():
    """Generate fingerprints with one dense cluster, pairs at each small Hamming distance, and singletons."""
    rng = random.Random(4)
    random_values = [rng.getrandbits(64) - 2**63 for _ in range(150)]
    cluster = [flip_random_bits(rng, -77, rng.randrange(1, 7)) for _ in range(250)]
    return sorted(
        {
            *random_values,
            *cluster,
            *(
                flip_random_bits(rng, value, i % 7)
                for i, value in enumerate(random_values[:70])
            ),
        }
    )


def smallest_connected(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def find_pairs_within_radius(values, radius):
    return [
        (left, right)
        for left in values
        for right in values
        if distance(left, right) <= radius
    ]


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "a B c", "a b c d", "a b c d e", "É é x " * 9, prose(0)]
)
def test_fingerprint_bit_is_set_by_strict_majority_of_shingles(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    assert fingerprint(text) % 2**64 == expected


def test_fingerprint_does_not_truncate_long_text():
    assert fingerprint("early " * 70_000 + "late " * 70_100) == fingerprint(
        "late late late late"
    )


def test_bk_tree_search_finds_all_matches_without_full_scan(monkeypatch):
    values = make_clustered_fingerprints()
    nodes = np.array(values)
    roots = np.zeros(len(values), int)
    parents = bk_trees.build_bk_trees(nodes, roots)
    edges = [
        (parent, distance(value, values[parent]))
        for value, parent in zip(values, parents)
    ]
    assert len(set(edges)) == len(edges)

    visits, hamming = [], bk_trees.hamming
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda left, right: visits.append(len(left)) or hamming(left, right),
    )
    monkeypatch.setattr(bk_trees, "_MAX_VISITS_AT_ONCE", 500)
    batches = bk_trees.search(nodes, parents, nodes, roots, 3)
    assert sorted(
        (values[a], values[b]) for batch in batches for a, b in zip(*batch)
    ) == find_pairs_within_radius(values, 3)
    assert sum(visits) < len(values) ** 2 / 2


@pytest.mark.parametrize("radius", [0, 1, 32, 63])
def test_bk_tree_search_handles_min_and_max_edge_distances(radius):
    values = [0, -1, 1, -2, 2**63 - 1, -(2**63), 2**32 - 1]
    nodes = np.array(values)
    roots = np.zeros(len(values), int)
    batches = bk_trees.search(
        nodes, bk_trees.build_bk_trees(nodes, roots), nodes, roots, radius
    )
    assert sorted(
        (values[a], values[b]) for batch in batches for a, b in zip(*batch)
    ) == sorted(find_pairs_within_radius(values, radius))


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**3, 5), (10**7, 15), (10**10, 35), (10**11, 70)]
)
def test_fingerprints_within_radius_share_a_bucket_at_any_corpus_size(
    fingerprints, tables
):
    masks = build_bucket_masks(fingerprints, 4)
    rng = random.Random(0)
    assert len(masks) == tables
    for difference in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize(("limit", "broadcast"), [("10m", True), ("-1", False)])
def test_sharding_skewed_bucket_preserves_components_with_few_edges(
    spark, configure, limit, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    values = make_clustered_fingerprints()
    edges_df = find_hamming_edges(
        materialize(create_local_dataframe(spark, zip(values), "fingerprint long")),
        4,
        shard_size=8,
    )
    assert ("BroadcastHashJoin" in plan_of(edges_df)) == broadcast
    edges = edges_df.collect()
    all_pairs = find_pairs_within_radius(values, 4)
    assert smallest_connected(values, edges) == smallest_connected(values, all_pairs)
    assert len(edges) < len(all_pairs) / 4


def test_single_cluster_avoids_all_pairs_shard_search(spark, monkeypatch):
    search_counts, search = [], simhash._search
    monkeypatch.setattr(
        simhash,
        "_search",
        lambda trees, *args: search_counts.append(trees.count())
        or search(trees, *args),
    )
    cluster, shard_size = range(512), 8
    edges_df = find_hamming_edges(
        materialize(create_local_dataframe(spark, zip(cluster), "fingerprint long")),
        4,
        shard_size,
    )
    assert set(smallest_connected(cluster, edges_df.collect()).values()) == {0}
    n_shards = len(build_bucket_masks(len(cluster), 4)) * len(cluster) // shard_size
    assert sum(search_counts) < 3 * n_shards


@pytest.mark.parametrize("links_at_once", [1, 600])
def test_connected_components_of_path_and_star_graphs(spark, links_at_once):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 900) if leaf != 500),
    ]
    edges_df = create_local_dataframe(
        spark, [sorted(edge) for edge in edges], "low long, high long"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 900), 100)
    assert sorted(
        find_connected_components(edges_df, links_at_once).collect()
    ) == sorted(expected.items())


def test_near_duplicate_groups_use_min_doc_id_and_include_edge_cases(
    spark, as_if_large
):
    rows = make_document_rows(NEAR_DUPLICATE_CORPUS) + EDGE_CASE_DOCUMENTS
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    groups = [
        0,
        1,
        1,
        1,
        1,
        5,
        1001,
        1001,
        1001,
        *range(1004, 1010),
        1009,
        1010,
        1010,
        -5,
        -5,
        None,
        None,
        1001,
    ]
    expected = [
        (row[0], fingerprint(row[1] or ""), group)
        for row, group in zip(rows, groups, strict=True)
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    df = with_conflicting_columns(
        documents(
            spark, make_document_rows(NEAR_DUPLICATE_CORPUS) + EDGE_CASE_DOCUMENTS
        )
    )
    deduplicated_df = drop_near_duplicates(df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == df.columns and {
        value for row in rows for value in row[4:]
    } == {"mine"}
    expected_ids = [0, 1, 5, 1001, *range(1004, 1011), 1010, -5, None, None]
    assert canonicalize_rows(row[:1] for row in rows) == canonicalize_rows(
        zip(expected_ids)
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
