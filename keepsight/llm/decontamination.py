"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Texts are normalised to space-delimited words with A-Z lower-cased. Benchmark items are split into
half-window chunks, so every window contains a complete chunk, and these chunks are the automaton's
patterns. One pass over a document finds all chunk matches, and only the windows around a match are then
looked up. This keeps the automaton proportional to the benchmark text. Documents are never shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keepsight.core.ordering import with_running_totals
from keepsight.core.runtime import materialize
from keepsight.functions.names import named
from keepsight.llm.rows import unique_column_name, with_struct_fields
from keepsight.llm.texts import chunk_texts, whole_text

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# A matcher uses about 100 bytes of memory in each task per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 8 * 1024**2

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_FINDINGS_SCHEMA = """struct<
    n_words: long, n_hit: long, item_ids: array<string>,
    spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add or replace the columns `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated`.

    Windows are built separately for each of `item_text_columns`, such as a question and an answer. A text
    shorter than `window_words` is a single window. A document word is a hit if it is in a matched window.
    `spans` are the contiguous ranges of hits, with `start` and `end` as zero-based, end-exclusive code point
    offsets into the original text. `item_ids` are sorted as strings. A document is contaminated if
    it has hits and they make up at least `min_hit_percent` of its words.

    The benchmark's size is checked before it is broadcast. If it exceeds `automaton_text_bytes`, it is
    matched in several passes over the documents, with the same result.

    Null and empty texts have no words, and long texts are scanned in full. Items with a null id produce
    hits but are omitted from `item_ids`, which is deduplicated. Rows are evaluated independently, so duplicate
    rows get the same result. An empty benchmark produces no hits, and empty input returns an empty result.
    """
    item_texts = explode(array(*map(whole_text, item_text_columns))).alias("text")
    items_df = benchmark.select(
        named(item_id_column).cast("string").alias("item_id"), item_texts
    )

    findings_column = unique_column_name(documents, "findings")
    scanned_df = documents.withColumn(findings_column, lit(None).cast(_FINDINGS_SCHEMA))
    for pass_index, item_batch in enumerate(
        _batch_by_bytes(items_df, automaton_text_bytes)
    ):
        # Materialize between passes so that a task never holds two automata.
        scanned_df = materialize(scanned_df) if pass_index else scanned_df
        broadcast_items = documents.sparkSession.sparkContext.broadcast(item_batch)
        scanned_df = scanned_df.withColumn(
            findings_column,
            _scan_column(
                broadcast_items,
                window_words,
                whole_text(text_column),
                col(findings_column),
            ),
        )

    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    return (
        with_struct_fields(scanned_df, col(findings_column))
        .drop(findings_column)
        .withColumn("contaminated", is_contaminated)
    )


def _batch_by_bytes(
    items_df: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Collect items to the driver one batch at a time. A batch may exceed `max_bytes` by at most one item."""
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    sized_df = items_df.where(col("text") != "").withColumn("size", item_bytes)
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= max_bytes:
        batches = [sized_df]
    else:
        cumulative_df = materialize(
            with_running_totals(sized_df, [], ["item_id", "text"], ["size"])
        )
        batches = (
            cumulative_df.where(
                col("size_before").between(start, start + max_bytes - 1)
            )
            for start in range(0, total_bytes, max_bytes)
        )
    for batch_df in batches:
        yield [tuple(item) for item in batch_df.select("item_id", "text").collect()]


def _scan_column(
    broadcast_items: Broadcast,
    window_words: int,
    text: Column,
    previous_findings: Column,
) -> Column:
    result_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = _Matcher(broadcast_items.value, window_words)
        for texts, previous in batches:
            for row_slice in chunk_texts(texts):
                rows = zip(
                    texts[row_slice].to_pylist(),
                    previous[row_slice].to_pylist(),
                    strict=True,
                )
                yield pa.array([matcher.scan(*row) for row in rows], arrow_type)

    return scan_batches(text, previous_findings)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so patterns match only whole words. Decode one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _Matcher:
    """An automaton over benchmark item chunks, with an index from each window to its item ids."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window_words: int):
        self._owners: dict[str, list[str | None]] = {}
        window_widths = defaultdict(set)
        for item_id, words in ((item_id, _words(text)) for item_id, text in items):
            if not words:
                continue
            width = min(window_words, len(words))
            for start in range(len(words) - width + 1):
                self._owners.setdefault(
                    _join_words(words[start : start + width]), []
                ).append(item_id)
            chunk_size = width if width == len(words) else (width + 1) // 2
            for start in range(0, len(words) - chunk_size + 1, chunk_size):
                window_widths[
                    _join_words(words[start : start + chunk_size]), chunk_size
                ].add(width)
        self._automaton = ahocorasick.Automaton()
        for (pattern, chunk_size), widths in window_widths.items():
            self._automaton.add_word(pattern, (chunk_size, tuple(widths)))
        self._automaton.make_automaton()

    def scan(self, text: str, previous: dict | None) -> tuple:
        """Scan one text and merge its findings with those from previous passes."""
        words = _words(text)
        ranges = (
            [(span["first_word"], span["end_word"]) for span in previous["spans"]]
            if previous
            else []
        )
        item_ids = set(previous["item_ids"] if previous else ())
        for start, end in self._around_pieces(_join_words(words)):
            if end <= len(words) and (
                matched_ids := self._owners.get(_join_words(words[start:end]))
            ):
                ranges.append((start, end))
                item_ids.update(matched_ids)
        merged = _merged(ranges)
        n_hit = sum(end - start for start, end in merged)
        return (
            len(words),
            n_hit,
            sorted(item_ids - {None}),
            list(_with_original_offsets(text, merged)),
        )

    def _around_pieces(self, normalised_text: str) -> Iterator[tuple[int, int]]:
        """Yield the word range of each candidate window that contains a matched chunk."""
        end_word = position = 0
        for last_space, (chunk_size, widths) in (
            self._automaton.iter(normalised_text) if self._owners else ()
        ):
            end_word += normalised_text.count(" ", position, last_space)
            position = last_space
            for width in widths:
                yield from (
                    (start, start + width)
                    for start in range(
                        max(0, end_word - width), end_word - chunk_size + 1
                    )
                )


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _with_original_offsets(
    text: str, ranges: list[list[int]]
) -> Iterator[tuple[int, int, int, int]]:
    word_matches, n_consumed = _WORD.finditer(text), 0
    for start, end in ranges:
        span_matches = list(islice(word_matches, start - n_consumed, end - n_consumed))
        n_consumed = end
        yield start, end, span_matches[0].start(), span_matches[-1].end()
