import math
import random
from collections import Counter

import pytest

from keepsight.core.runtime import create_local_dataframe
from keepsight.llm.mixing import Mixture, mix_sources, plan_mix, compute_source_targets
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    canonicalize_rows,
    with_conflicting_columns,
    split_words,
)

MIXTURE = Mixture((5, 2, 1), volume=1.5, max_epochs=2)
SOURCES = ["web"] * 4 + ["books", "Zines", "é", "forum", None]
ROWS = [
    (key, "word " * (key * 37 % 101), None, SOURCES[key % len(SOURCES)])
    for key in range(900)
] + EDGE_CASE_DOCUMENTS


def compute_expected_targets(sizes, weights, volume, max_epochs):
    targets, pending_sources = {}, {source for source in sizes if weights.get(source)}
    while pending_sources:
        remaining_budget = volume * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
        pending_sources -= set(targets)
    return dict.fromkeys(sizes, 0) | targets


def collect_source_targets(spark, sizes, mixture):
    sizes_df = create_local_dataframe(
        spark, sizes.items(), "source string, source_size long"
    )
    return {
        row.source: row.target
        for row in compute_source_targets(sizes_df, mixture).collect()
    }


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, ROWS), MIXTURE).collect()


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    sizes = {None: 300, "b": 440, "a": 210, "B": 50}
    assert collect_source_targets(spark, sizes, MIXTURE) == pytest.approx(
        {"B": 100, "a": 420, "b": 380, None: 600}
    )


@pytest.mark.parametrize("volume", [0.3, 1.5, 5])
def test_named_weight_targets_match_iterative_allocation(spark, volume):
    rng = random.Random(volume)
    sizes = {
        source: rng.choice([0, 10, 10, 500, 9000]) for source in [None, *"abcdefghijk"]
    }
    weights = {
        source: rng.choice([0, 0.5, 1, 1, 7])
        for source in [None, *"abcdefghi", "absent"]
    }
    expected = compute_expected_targets(sizes, weights, volume, 2)
    assert collect_source_targets(
        spark, sizes, Mixture(weights, volume, 2)
    ) == pytest.approx(expected)


def test_copy_counts_round_sampling_rate_and_meet_source_targets(plan):
    assert canonicalize_rows(row[:3] for row in plan) == canonicalize_rows(
        (row[0], row[3], len(split_words(row[1]))) for row in ROWS
    )
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        (size, target), rate = (
            source_rows[0][3:5],
            source_rows[0].target / source_rows[0].source_size,
        )
        assert size == sum(row.size for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } and rate <= 2
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) < max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(
    spark, plan, as_if_large
):
    df = with_conflicting_columns(documents(spark, ROWS[::-1])).repartition(7)
    mixed_df = mix_sources(df, MIXTURE)
    expected = Counter(
        key for row in plan for key in [(row.doc_id, row.size, "mine")] * row.copies
    )
    assert mixed_df.columns == df.columns
    assert (
        Counter(
            (row.doc_id, len(split_words(row.text)), row.copies)
            for row in mixed_df.collect()
        )
        == expected
    )


def test_random_offset_samples_single_document_sources_at_expected_rate(spark):
    df = documents(
        spark,
        [(key, "word", None, f"source {key}") for key in range(400)]
        + [(400, "", None, "empty")],
    )
    first_plan, second_plan = (
        plan_mix(df, Mixture([1], volume=0.25, seed=seed)).collect() for seed in (1, 2)
    )
    assert 70 < sum(row.copies for row in first_plan) < 130
    assert sorted(first_plan) != sorted(second_plan) and max(first_plan)[3:] == (
        0,
        0,
        0,
    )


def test_handles_empty_input_and_rejects_negative_weights(no_documents):
    assert plan_mix(no_documents, MIXTURE).collect() == []
    with pytest.raises(ValueError, match="negative"):
        Mixture({"web": -1})
