from pyspark.sql.functions import lit, lower
from tokenizers import Tokenizer

from keepsight.llm.encoding import resolve_tokenizer_path
from keepsight.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_document_rows,
    prose,
    canonicalize_rows,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def compute_expected_counts(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return canonicalize_rows(
        (doc_id, len(text.encode()), len(tokenizer.encode(text).ids))
        for doc_id, text in texts
    )


def test_edge_cases_are_counted_and_each_distinct_text_is_cached_once(
    spark, tmp_path, as_if_large
):
    rows = EDGE_CASE_DOCUMENTS + make_document_rows([prose("copied")] * 40)
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(BYTE_BPE),
        str(tmp_path),
    )
    assert canonicalize_rows(
        counts_df.drop("cached").collect()
    ) == compute_expected_counts(rows, BYTE_BPE)
    assert spark.read.parquet(str(tmp_path)).count() == len(
        {text or "" for _, text, *_ in rows}
    )


def test_rerun_reuses_cached_counts_and_appends_only_cache_misses(spark, tmp_path):
    def collect_counts(texts, tokenizer_name, cache_name):
        counts_df = count_tokens(
            documents(spark, make_document_rows(texts)),
            resolve_tokenizer_path(tokenizer_name),
            str(tmp_path / cache_name),
        )
        return [(row.n_tokens, row.cached) for row in sorted(counts_df.collect())]

    assert collect_counts(["one two"], BYTE_BPE, "honest") == [(2, False)]
    # Cache a deliberately wrong count twice to verify that hits are not re-tokenized and do not duplicate output rows.
    entry_df = spark.read.parquet(str(tmp_path / "honest")).withColumn(
        "n_tokens", lit(99).cast("long")
    )
    entry_df.union(entry_df).write.parquet(
        str(tmp_path / "marked"), partitionBy="tokenizer"
    )

    assert collect_counts(["one two", "three", "three"], BYTE_BPE, "marked") == [
        (99, True),
        (1, False),
        (1, False),
    ]
    assert collect_counts(["one two"], WORD_BPE, "marked") == [(2, False)]
    assert spark.read.parquet(str(tmp_path / "marked")).count() == 4


def test_texts_with_same_normalized_form_share_a_cache_entry(spark, tmp_path):
    rows = make_document_rows(["Hello World", "HELLO world"])
    counts_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(WORD_BPE),
        str(tmp_path),
        normalize=lower,
    )
    assert canonicalize_rows(
        counts_df.drop("cached").collect()
    ) == compute_expected_counts(rows, WORD_BPE)
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_empty_input_writes_no_cache_files(tmp_path, no_documents):
    assert (
        count_tokens(
            no_documents, resolve_tokenizer_path(BYTE_BPE), str(tmp_path)
        ).collect()
        == []
    )
    assert list(tmp_path.iterdir()) == []
