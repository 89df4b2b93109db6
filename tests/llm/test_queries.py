"""Test the corpus queries on the sample tables with production settings."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from keepsight.llm import queries
from keepsight.llm.encoding import resolve_tokenizer_path
from keepsight.llm.simhash import fingerprint
from keepsight.sources.tables import read_table, table_path
from tests.support import assert_same_rows, pairwise_roc_auc, run_statement

QUERIES = (
    queries.quality_scores,
    queries.packed_tokens,
    queries.quality_verdicts,
    queries.simhash_groups,
    queries.source_mix,
    queries.page_texts,
    queries.token_counts,
    queries.languages,
    queries.benchmark_overlap,
)


@pytest.fixture(scope="module")
def results(spark, sample_folder):
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, sample_folder).toArrow(), QUERIES),
            )
        )


@pytest.fixture(scope="module")
def beside_documents(results, sample_folder):
    """Return a function that joins a query's result to all documents and their labels, sorted by doc_id."""
    documents, labels = (
        pd.read_parquet(table_path(sample_folder, name))
        for name in ("documents", "labels")
    )

    def join_with_documents(query):
        result_df = results[query].to_pandas()
        assert sorted(result_df.doc_id) == sorted(documents.doc_id)
        return (
            documents.merge(labels, how="left").merge(result_df).sort_values("doc_id")
        )

    return join_with_documents


def encode_texts(texts, tokenizer_name):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(
            resolve_tokenizer_path(tokenizer_name)
        ).encode_batch(list(texts))
    ]


def test_quality_and_language_predictions_are_accurate_on_holdout(beside_documents):
    scores_df = beside_documents(queries.quality_scores)
    languages_df = beside_documents(queries.languages)
    assert scores_df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_df.doc_id
    ]
    holdout_df = scores_df[scores_df.held_out].dropna()
    assert (
        pairwise_roc_auc(holdout_df.quality, holdout_df.score) > 0.97
        and (holdout_df.predicted == holdout_df.quality).mean() > 0.95
    )
    assert (languages_df.lang_pred == languages_df.lang)[
        languages_df.held_out
    ].mean() > 0.98
    assert languages_df.rejected[languages_df.quality == 1].mean() < 0.01


def test_holdout_labels_do_not_leak_into_training(
    spark, tmp_path, sample_folder, results
):
    """Corrupting the quality and language labels of held-out documents must not change the results."""
    for name, column, bad_label in (
        ("labels", "quality", 1 - col("quality")),
        ("documents", "lang", lit("xx")),
    ):
        corrupted = when(queries.held_out(), bad_label).otherwise(col(column))
        read_table(spark, sample_folder, name).withColumn(
            column, corrupted
        ).write.parquet(table_path(tmp_path, name))
    for query in (queries.quality_scores, queries.languages):
        assert_same_rows(query(spark, str(tmp_path)), results[query])


def test_quality_rules_keep_good_documents_and_reject_most_bad_ones(beside_documents):
    result_df = beside_documents(queries.quality_verdicts)
    pass_rates = result_df[~result_df.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2


def test_stored_tokens_and_cached_counts_match_reference_tokenizer(beside_documents):
    tokens_df = beside_documents(queries.packed_tokens)
    counts_df = beside_documents(queries.token_counts)
    sequences = [
        np.array([*ids, 2], "<u4")
        for ids in encode_texts(tokens_df.text, "word_bpe_49k.json")
    ]
    assert tokens_df.ids_crc32.tolist() == [
        zlib.crc32(ids.tobytes()) for ids in sequences
    ]
    assert (tokens_df.start + tokens_df.n_tokens).tolist() == np.cumsum(
        list(map(len, sequences))
    ).tolist()
    assert counts_df.n_tokens.tolist() == list(
        map(len, encode_texts(counts_df.text, "byte_bpe_50k.json"))
    )
    assert counts_df.over_limit.equals(counts_df.n_tokens > 1024)


def test_simhash_groups_match_brute_force_comparison(beside_documents):
    groups_df = beside_documents(queries.simhash_groups)
    fingerprints = np.array(
        [fingerprint(text) % 2**64 for text in groups_df.text], np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    labels = groups_df.doc_id.to_numpy()
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = next_labels
    assert groups_df.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    assert groups_df.component_id.tolist() == labels.tolist()


def test_source_mix_upsamples_corpus_by_fifty_percent(beside_documents):
    mix_df = beside_documents(queries.source_mix)
    by_source = mix_df.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert by_source.target.sum() == pytest.approx(1.5 * mix_df["size"].sum())
    assert ((by_source.taken - by_source.target).abs() < by_source["size"]).all()
    assert (mix_df.taken <= 2 * mix_df["size"]).all()


def test_page_texts_extracts_article_content(results, sample_folder):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = pd.read_parquet(table_path(sample_folder, "pages")).merge(
        results[queries.page_texts].to_pandas(), "left"
    )
    assert pages.text.equals(pages.html.map(extract_article)) and pages.n_chars.equals(
        pages.text.str.len()
    )


def test_benchmark_overlap_matches_reference_sql(results, sample_folder):
    assert_same_rows(
        results[queries.benchmark_overlap],
        run_statement(queries.BENCHMARK_OVERLAP_SQL, sample_folder),
    )
