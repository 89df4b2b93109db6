"""Test the five pipeline stages on a synthetic corpus with one injected case per filter."""

import re
import zlib
from collections import Counter
from importlib.resources import files

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keepsight.core.runtime import create_local_dataframe, materialize
from keepsight.llm.encoding import resolve_tokenizer_path
from keepsight.llm.queries import END_ID, TRAINING_TOKENIZER
from keepsight.llm.token_store import TokenStore
from keepsight.sources.tables import read_table, table_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    canonicalize_rows,
    with_conflicting_columns,
)

BENCHMARK_QUESTION = prose("question", 30)
CLEAN_DOCUMENTS = [
    (key, prose(key, 150, lang), lang, f"source {key % 5}")
    for key, lang in enumerate(["north", "south"] * 30)
]
FOREIGN, COPIED, LEAKED = 100, 101, 102
INJECTED_DOCUMENTS = [
    (FOREIGN, prose("foreign", 150, "west"), None, "web"),
    (COPIED, CLEAN_DOCUMENTS[4][1].replace("\n", " "), "north", "web"),
    (LEAKED, f"{prose('leaked')} {BENCHMARK_QUESTION}", "north", "web"),
]


def write_data_folder(spark, data_dir, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        table_path(data_dir, "documents")
    )
    create_local_dataframe(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(table_path(data_dir, "benchmark"))
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = write_data_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCUMENTS + INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS,
    )
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_filter_drops_only_expected_documents(outputs):
    ids = [Counter(row.doc_id for row in rows) for rows in outputs]
    no_letter_ids = [None, 1001, 1002, 1003, 1004]
    unknown_language_ids = [FOREIGN, 1005, 1006, 1008]
    assert (
        Counter([*no_letter_ids, FOREIGN, 1008])
        <= ids[0] - ids[1]
        <= Counter(no_letter_ids + unknown_language_ids)
    )
    assert ids[1] - ids[2] == Counter([COPIED, 1009, 2**62])
    assert ids[2] - ids[3] == Counter([LEAKED])


def test_mixing_doubles_small_sources_and_fills_remainder_from_large_source(outputs):
    row_counts = Counter(outputs[4])
    assert set(row_counts) == set(outputs[3])
    assert {count for row, count in row_counts.items() if row.source != "web"} == {2}
    assert {count for row, count in row_counts.items() if row.source == "web"} == {1, 2}


def test_every_mixed_row_is_stored_as_tokens(outputs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
    expected = [
        (row.doc_id, np.array([*tokenizer.encode(row.text).ids, END_ID], "<u4"))
        for row in outputs[4]
    ]
    actual = [(row.doc_id, row.n_tokens, row.ids_crc32) for row in outputs[5]]
    assert canonicalize_rows(actual) == canonicalize_rows(
        (key, len(ids), zlib.crc32(ids.tobytes())) for key, ids in expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_dir = str(tmp_path / "tokens")
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, []), tokens_dir
        ).collect()
        == []
    )
    assert TokenStore.open(spark, tokens_dir).n_tokens == 0


def test_readme_example_runs(spark, tmp_path):
    readme = (files("keepsight.llm") / "README.md").read_text(encoding="utf-8")
    namespace = {
        "documents": documents(
            spark, [(*row[:3], "web") for row in CLEAN_DOCUMENTS + INJECTED_DOCUMENTS]
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
        "output_folder": str(tmp_path),
        "tokenizer_path": resolve_tokenizer_path(TRAINING_TOKENIZER),
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert len(namespace["first_sequence"]) == 1024
