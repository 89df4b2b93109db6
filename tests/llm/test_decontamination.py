"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re

import pytest

from keepsight.core.runtime import create_local_dataframe
from keepsight.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    make_document_rows,
    prose,
    canonicalize_rows,
    with_conflicting_columns,
)
from tests.support import plan_of


def items(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_contamination(text, benchmark, window_words):
    words = split_normalized_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_normalized_words(item_text)) for item_id, item_text in benchmark
    ):
        ngram_size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    "automaton_text_bytes", [10**6, 70], ids=["one pass", "several passes"]
)
def test_contamination_matches_brute_force_search(spark, automaton_text_bytes):
    rng = random.Random(3)

    def random_text(word_count):
        vocabulary = ["a", "A", "b", "ab", "é", "É", "7"]
        separators = [" ", ", ", "\n", "_", "--"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(word_count)
        )

    benchmark = [(i % 11, random_text(2 + i % 5)) for i in range(12)] + [
        (None, "7 7"),
        (50, None),
        (51, "?!"),
    ]
    df = documents(
        spark, make_document_rows(random_text(rng.randrange(60)) for _ in range(150))
    )
    options = {"window_words": 4, "automaton_text_bytes": automaton_text_bytes}
    rows = find_contamination(df, items(spark, benchmark), **options).collect()
    assert len(rows) == 150 and 30 < sum(row.contaminated for row in rows) < 150
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids) == compute_expected_contamination(
            row.text, benchmark, 4
        )
        for span in row.spans:
            assert (
                split_normalized_words(row.text[span.start : span.end])
                == split_normalized_words(row.text)[span[0] : span[1]]
            )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = create_local_dataframe(
        spark,
        [("q1", "What is the café called?", "Blue Moon")],
        "id string, q string, a string",
    )
    text = "\U0001f680 ünï:  WHAT is\n\nthe café... called? No bluemoon, blue moons, but “the” BLUE-moon!"
    options = {"item_id_column": "id", "item_text_columns": ("q", "a")}
    result_df = find_contamination(
        documents(spark, make_document_rows([text])), benchmark_df, **options
    )
    (row,) = result_df.collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is\n\nthe café... called",
        "BLUE-moon",
    ]
    assert row.item_ids == ["q1"] and "Exchange" not in plan_of(result_df)


def test_default_thresholds_are_13_words_and_5_percent_overlap(spark):
    item_words = [f"w{index}" for index in range(30)]
    texts = [
        " ".join(item_words[5 : 5 + overlap] + ["x"] * padding)
        for overlap, padding in [(12, 0), (13, 247), (13, 248)]
    ]
    rows = find_contamination(
        documents(spark, make_document_rows(texts)),
        items(spark, [(1, " ".join(item_words))]),
    ).collect()
    assert [(row.n_hit, row.contaminated) for row in sorted(rows)] == [
        (0, False),
        (13, True),
        (13, False),
    ]


def test_edge_case_documents_are_fully_scanned(spark):
    benchmark = [
        (1, EDGE_CASE_DOCUMENTS[6][1].rsplit("\n", 1)[1]),
        (2, prose("repeated", 20)),
        (10, "two words"),
    ]
    rows = find_contamination(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)),
        items(spark, benchmark),
    ).collect()
    expected = [
        (*row, *compute_expected_contamination(row[1], benchmark, 13), "mine")
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert canonicalize_rows(
        (*row[:4], row.n_words, row.n_hit, row.item_ids, row["_findings"])
        for row in rows
    ) == canonicalize_rows(expected)
    assert {row.doc_id for row in rows if row.n_hit} == {1005, 1007, 1009}


def test_handles_empty_inputs(spark, no_documents):
    assert find_contamination(no_documents, items(spark, [(1, "a b")])).collect() == []
    (row,) = find_contamination(
        documents(spark, make_document_rows(["a b"])), items(spark, [])
    ).collect()
    assert row[4:] == (2, 0, [], [], False)
