import random
import re
from collections import Counter

import numpy as np
import pytest

from keepsight.core.runtime import create_local_dataframe, materialize
from keepsight.llm.quality_rules import apply_quality_rules, text_statistics
from keepsight.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_covariance,
)
from keepsight.llm.texts import whole_text
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_document_rows,
    prose,
    canonicalize_rows,
    with_conflicting_columns,
    split_words,
)


def compute_expected_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def run_reference_concentration_steps(points, support):
    """Estimate the robust center and covariance using concentration steps (C-steps) with exact distance ranks."""
    center = np.median(points, axis=0)
    covariance = np.eye(2)
    for _ in range(50):
        distances = np.einsum(
            "ni,ij,nj->n", points - center, np.linalg.inv(covariance), points - center
        )
        inliers = points[np.argsort(distances)[: int(support * len(points))]]
        center = inliers.mean(axis=0)
        covariance = np.cov(inliers.T, bias=True)
    return center, covariance * support / chi_square_cdf(
        chi_square_quantile(support, 2), 4
    )


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\n", " \r\n", "é* |\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(200)]
    texts += ["a " * n for n in (8, 9, 200_000)]
    actual = (
        documents(spark, make_document_rows(texts))
        .select("text", text_statistics(whole_text("text")))
        .collect()
    )
    assert [tuple(statistics) for _, statistics in actual] == [
        compute_expected_text_stats(text) for text, _ in actual
    ]


def test_chi_square_quantiles_match_published_values():
    actual = [
        chi_square_quantile(*args)
        for args in [(0.95, 1), (0.5, 2), (0.999, 4), (0.975, 5)]
    ]
    assert actual == pytest.approx([3.841, 1.386, 18.467, 12.833], abs=1e-3)


def test_robust_covariance_tolerates_twenty_percent_outliers(spark, as_if_large):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([3, -1], [[4, 1.8], [1.8, 1]], 2400)
    groups = {
        "tilted": np.vstack([inliers, rng.normal([6, -6], 0.3, (600, 2))]),
        "round": rng.normal(9, 1, (1500, 2)),
    }
    rows = [
        (name, point.tolist()) for name, points in groups.items() for point in points
    ]
    points_df = materialize(
        create_local_dataframe(spark, rows, "group string, vector array<double>")
    )

    for name, center, (a, b, c), _ in fit_robust_covariance(
        points_df, (0.01, 0.01), 0.75, tolerance=0.002
    ).collect():
        expected_center, expected_covariance = run_reference_concentration_steps(
            groups[name], 0.75
        )
        np.testing.assert_allclose(center, expected_center, atol=0.05)
        np.testing.assert_allclose(
            [[a * a, a * b], [a * b, b * b + c * c]],
            expected_covariance,
            rtol=0.03,
            atol=0.08,
        )
        np.testing.assert_allclose(
            center, {"tilted": [3, -1], "round": [9, 9]}[name], atol=0.15
        )


def test_outliers_are_detected_per_source(spark, assert_native):
    def make_table_text(seed):
        return prose(seed).replace(" ", " | ")

    rows = [
        (seed, make_table_text(seed) if seed < 8 else prose(seed), "north", "web")
        for seed in range(50)
    ]
    rows += [
        (seed, prose(seed) if seed == 100 else make_table_text(seed), "north", None)
        for seed in range(100, 130)
    ]
    rows += [
        (200, prose(0, 9000), "north", "web"),
        (201, prose(0, 19), "north", "web"),
        (202, make_table_text(0), None, "web"),
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert {row.doc_id for row in result_df.collect() if not row.kept} == {
        *range(8),
        100,
        201,
    }
    assert_native(result_df)


def test_repetition_rule_fails_above_thirty_percent_and_edge_cases_are_classified(
    spark,
):
    def make_repetitive_text(n_unique_words):
        passage = [f"p{i}" for i in range(15)]
        return " ".join([*passage, *(f"w{i}" for i in range(n_unique_words)), *passage])

    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, make_repetitive_text(70), None, "a"),
        (2, make_repetitive_text(69), None, "b"),
        (3, prose(3, 20), "", ""),
    ]
    actual = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert canonicalize_rows(row[:7] for row in actual) == canonicalize_rows(
        (row[0], *compute_expected_text_stats(row[1])) for row in rows
    )
    assert {row.doc_id for row in actual if row.base_failed} == {
        None,
        2,
        *range(1001, 1007),
        1008,
    }
    assert all(
        row.kept != row.base_failed and (row.distance is None) == row.base_failed
        for row in actual
    )


def test_empty_input_returns_no_rows(no_documents):
    assert apply_quality_rules(no_documents).collect() == []
