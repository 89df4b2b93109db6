from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from keepsight.llm import encoding
from keepsight.llm.bit_packing import required_bit_width, pack, unpack
from keepsight.llm.encoding import (
    Encoder,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from keepsight.llm.token_store import TokenStore, write_tokens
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
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　᠎​́aZ7.,'éàΣİ中",
    "  ",
    " to",
    "'s",
    "<|endoftext|>",
]
ROWS = (
    make_document_rows(prose(seed, seed * 7 % 90) for seed in range(60))[::-1]
    + EDGE_CASE_DOCUMENTS
)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def both_encoders(request):
    definition = read_tokenizer_definition(resolve_tokenizer_path(request.param))
    return Encoder(definition), Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    df = with_conflicting_columns(documents(spark, ROWS))
    folder = str(tmp_path_factory.mktemp("tokens"))
    return write_tokens(
        df, folder, resolve_tokenizer_path(WORD_BPE), 2, shards=3, block_tokens=500
    )


@pytest.fixture(scope="module")
def stored(store):
    return sorted(store.documents().collect(), key=lambda row: row.start)


def get_reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [
        required_bit_width(size) for size in (1, 2, 3, 32_000, 49_408, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="don't fit in 3 bits"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_packing_is_little_endian_and_any_slice_round_trips(bits):
    values = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1
    )
    packed = pack(values, bits)
    expected = sum(int(value) << bits * i for i, value in enumerate(values))
    assert packed == expected.to_bytes((21 * bits + 7) // 8, "little")
    for start in range(22):
        for count in range(22 - start):
            assert (
                unpack(packed, bits, start, count).tolist()
                == values[start : start + count].tolist()
            )


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    assert encoder.by_word
    actual = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert actual.to_pylist() == [
        get_reference_token_ids(tokenizer, text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(both_encoders, monkeypatch):
    encoder, tokenizer = both_encoders
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 50)
    for text in map(prose, range(4)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            get_reference_token_ids(tokenizer, text)
        ]


def test_position_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Strip()
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.by_word
    assert encoder.encode(pa.array([prose(1), ""])).to_pylist() == [
        get_reference_token_ids(tokenizer, prose(1)),
        [],
    ]


def test_token_ids_round_trip_for_every_row(stored):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert canonicalize_rows(actual) == canonicalize_rows(
        (doc_id, [*get_reference_token_ids(tokenizer, text), 2])
        for doc_id, text, *_ in ROWS
    )


def test_documents_are_stored_contiguously_in_doc_id_order(store, stored):
    assert [row.doc_id for row in stored] == [None] * 3 + sorted(
        row[0] for row in ROWS if row[0] is not None
    )
    assert [*(row.start for row in stored), store.n_tokens] == [
        0,
        *np.cumsum([row.n_tokens for row in stored]),
    ]
    assert store.bits == 16
    assert all(
        len(block.packed) == 2 * (block.end - block.offset)
        for block in store.blocks().collect()
    )


def test_store_supports_random_access_reads(spark, store, stored):
    sequence = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    reopened = TokenStore.open(spark, store.folder)
    shard_boundary = store.shard_starts[1]
    for start, count in [
        (0, 1),
        (497, 1200),
        (shard_boundary - 3, 9),
        (shard_boundary, 0),
        (len(sequence) - 5, 5),
    ]:
        assert (
            reopened.read(start, count).tolist()
            == sequence[start : start + count].tolist()
        )
    with pytest.raises(IndexError):
        reopened.read(len(sequence), 1)


def test_out_of_vocabulary_eos_id_increases_bit_width(spark, tmp_path):
    token_store = write_tokens(
        documents(spark, make_document_rows(["a"])),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE),
        70_000,
        shards=1,
    )
    assert (token_store.bits, token_store.read(0, 2).tolist()) == (17, [64, 70_000])


def test_empty_input_writes_empty_store_and_incomplete_store_fails_to_open(
    spark, tmp_path, no_documents
):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
    empty_store = write_tokens(
        no_documents, str(tmp_path), resolve_tokenizer_path(WORD_BPE), 2
    )
    assert (empty_store.n_tokens, empty_store.documents().collect()) == (0, [])
    assert Path(tmp_path, "manifest.json").exists()
