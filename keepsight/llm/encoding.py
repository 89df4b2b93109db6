"""Encode texts in Spark tasks using a tokenizer file from the `tokenizers` library.

Most tokenizers never merge across word boundaries. For those, each distinct word is encoded once
and its token ids are cached, which gives the same ids several times faster.
"""

import os
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keepsight.llm.texts import chunk_texts

FOLDER_VARIABLE = "TOKENIZER_DIR"

# Batch size for callers: large enough for words to repeat, small enough to fit in a task's memory.
ENCODING_BYTES = 4 * 1024**2

_REMEMBERED_WORDS = 750_000
_MAX_CACHE_BYTES = 16 * 1024**2
_LIBRARY_CALL_BYTES = 4 * 1024
_WORDS_PER_SENTENCE = 100
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Texts whose ids change if the tokenizer uses context across word boundaries or special-cases the start of a text.
_PROBE_TEXTS = (
    "It is one of the best, isn't it?  We 're in New York .\nOf the 1 000 (or 12 345);\n\n\tend. ",
    "e.g., a.com's.'s wait... so,, x.\n\ny",
    " if (x) {\r\n    return y;\n}\n",
    "É ́a ΟΔΟΣ ΚΑΙ   中 文　 \n",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON definition on the driver, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


def vocabulary_size(definition: str) -> int:
    """Return the tokenizer's largest token id plus one."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


def _build_word_ending_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two masks indexed by the last two UTF-8 bytes: definitely not whitespace, and ASCII letter."""
    ends_in_non_space = np.ones((256, 256), bool)
    ends_in_letter = np.zeros((256, 256), bool)
    ends_in_non_space[:, : ord(" ") + 1] = False
    for space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        ends_in_non_space[tuple(space.encode()[-2:])] = False
    ends_in_letter[:, list(ascii_letters.encode())] = True
    return ends_in_non_space, ends_in_letter


class Encoder:
    """Encodes full texts without truncation, padding or added special tokens. Use one instance per task."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._before_space, self._before_stop = _build_word_ending_tables()
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._stop_ids = self._tokenizer.encode(".", add_special_tokens=False).ids
        self.by_word = self._keeps_words_apart()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. `texts` must not contain nulls."""
        return (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode_directly(texts)
        )

    def _keeps_words_apart(self) -> bool:
        """Return whether the tokenizer splits at every `_split` boundary and no added token spans one."""
        added_tokens = list(self._tokenizer.get_added_tokens_decoder().values())
        token_texts = pa.array([token.content for token in added_tokens], pa.string())
        is_context_sensitive = any(
            token.rstrip or token.single_word or token.content.isspace()
            for token in added_tokens
        )
        if (
            is_context_sensitive
            or len(self._split(token_texts)[0]) > len(added_tokens)
            or self._tokenizer.pre_tokenizer is None
        ):
            return False
        probes = pa.array(_PROBE_TEXTS)
        boundaries_match = self._pre_tokens(self._split(probes)[0]) == self._pre_tokens(
            probes
        )
        return boundaries_match and self._encode_by_word(probes).equals(
            self._encode_directly(probes)
        )

    def _pre_tokens(self, texts: pa.Array) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            texts.to_pylist()
            if normalizer is None
            else map(normalizer.normalize_str, texts.to_pylist())
        )
        return [
            pre_token
            for text in normalized
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)
        ]

    def _encode_directly(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for row_slice in chunk_texts(texts, _LIBRARY_CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _MAX_CACHE_BYTES
        ):
            # Frequent words tend to appear first, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        words, text_offsets = self._split(texts)
        n_cached = len(self._words)
        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_new_words(self._words[n_cached:])]
        )
        ids = self._word_ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _encode_new_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, r"^[ \n]\pL*[A-Za-z]$").to_numpy(
            zero_copy_only=False
        )
        id_arrays = [
            self._encode_directly(words.filter(~is_plain)),
            self._encode_plain(words.filter(is_plain)),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode words in period-delimited batches, since the library's per-text overhead exceeds its per-word cost."""
        batches = (
            words[start : start + _WORDS_PER_SENTENCE]
            for start in range(0, len(words), _WORDS_PER_SENTENCE)
        )
        sentences = pa.array(
            [".".join([*batch.to_pylist(), ""]) for batch in batches], pa.string()
        )
        ids = self._encode_directly(sentences).flatten().to_numpy()
        delimiter_indices = np.flatnonzero(np.isin(ids, self._stop_ids))
        if len(delimiter_indices) != len(words):
            return self._encode_directly(words)
        offsets = np.append(
            0, delimiter_indices - np.arange(len(delimiter_indices))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, delimiter_indices))

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words, and return it with the word offsets of the text boundaries.

        Whitespace attaches to the following word, and a period or comma after a letter starts a new word.
        """
        texts = texts.cast(pa.large_string())
        _, offset_buffer, byte_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(byte_buffer, np.uint8)[offsets[0] : offsets[-1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        for (delimiter_a, delimiter_b), ends_word in (
            (b" \n", self._before_space),
            (b".,", self._before_stop),
        ):
            positions = np.flatnonzero(
                (data[2:] == delimiter_a) | (data[2:] == delimiter_b)
            )
            is_boundary[
                positions[ends_word[data[positions], data[positions + 1]]] + 2
            ] = True
        is_boundary[offsets - offsets[0]] = True
        boundaries = np.flatnonzero(is_boundary) + offsets[0]
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), byte_buffer
        )
        return words, np.searchsorted(boundaries, offsets)
