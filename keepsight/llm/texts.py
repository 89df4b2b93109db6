"""Helpers for reading text columns and applying Python UDFs to them in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keepsight.functions.names import named

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 1024**2


def whole_text(column: str) -> Column:
    """Read a text column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit(""))


def chunk_by_size(sizes: Sequence[int] | pa.Array, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size, excluding each slice's first item, is at most `limit`."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        )
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def chunk_texts(texts: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about `limit` bytes, so memory use scales with the longest text rather than the batch."""
    return chunk_by_size(pc.binary_length(texts), limit)


def make_text_udf(
    batch_fn_factory: Callable[[], Callable[[list[str]], Sequence]], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF for `whole_text` columns.

    Each task calls `batch_fn_factory` once to get the function that maps a list of texts to their results.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield pa.array(batch_fn(texts[chunk].to_pylist()), arrow_type)

    return process_texts
