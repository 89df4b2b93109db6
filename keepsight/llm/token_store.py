"""Storage for a tokenized corpus as one sequence of token ids, bit-packed at the vocabulary's minimum width.

    manifest.json     bits per id, end-of-document id, and each shard's files and start offset; written last
    blocks.parquet/   one uncompressed file per shard, one row per block of whole documents

Each block stores its `offset` and `end` within its shard, its `packed` token ids, and its document ids
and lengths. This allows random access by token position: the manifest locates the shard, the offsets
locate the block, and the fixed width gives the bit offset. Blocks are written with Spark's writer, so
any file system is supported and a retried task leaves only one file.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from keepsight.core import files
from keepsight.core.runtime import estimate_source_bytes
from keepsight.functions.names import named
from keepsight.llm.bit_packing import required_bit_width, pack, unpack
from keepsight.llm.encoding import (
    ENCODING_BYTES,
    Encoder,
    read_tokenizer_definition,
    vocabulary_size,
)
from keepsight.llm.texts import chunk_by_size, chunk_texts, whole_text

_MANIFEST_FILE = "manifest.json"
_BLOCKS_PATH = "blocks.parquet"
_BLOCK_SCHEMA = (
    "shard int, offset long, end long, packed binary, doc_lengths array<long>"
)

# Small row groups keep random reads fast. Packed ids do not benefit from dictionary encoding.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 1024**2,
}

_SHARD_INPUT_BYTES = 32 * 1024**2
_MAX_SHARDS_PER_CORE = 64


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store. The last element of `shard_starts` is the total token count."""

    spark: SparkSession
    folder: str
    bits: int
    end_id: int
    shard_starts: list[int]
    shard_files: list[list[str]]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the store in `folder`. Raises FileNotFoundError if it is missing or incomplete."""
        return cls(
            spark,
            folder,
            **json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILE}")),
        )

    @property
    def n_tokens(self) -> int:
        """The total number of tokens, including end-of-document tokens."""
        return self.shard_starts[-1]

    def blocks(self) -> DataFrame:
        """Read the stored blocks without unpacking them."""
        return self.spark.read.parquet(f"{self.folder}/{_BLOCKS_PATH}")

    def documents(self) -> DataFrame:
        """Return each document's `start` offset, `n_tokens`, and `ids` as little-endian 32-bit integers."""
        blocks = self.blocks()
        bits = self.bits
        shard_starts = self.spark.sparkContext.broadcast(self.shard_starts)
        schema = StructType.fromDDL("start long, n_tokens long, ids binary")
        schema.add("doc_id", blocks.schema["doc_ids"].dataType.elementType)
        arrow_schema = to_arrow_schema(schema)

        def unpack_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in batch.to_struct_array()
            ):
                lengths = block["doc_lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                token_ids = unpack(block["packed"].as_py(), bits, 0, int(ends[-1]))
                starts = (
                    shard_starts.value[block["shard"].as_py()]
                    + block["offset"].as_py()
                    + ends
                    - lengths
                )
                doc_token_bytes = [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(token_ids, ends[:-1])
                ]
                yield pa.record_batch(
                    [starts, lengths, doc_token_bytes, block["doc_ids"].values],
                    schema=arrow_schema,
                )

        return blocks.mapInArrow(unpack_documents, schema).select(
            "doc_id", "start", "n_tokens", "ids"
        )

    def read(self, start: int, count: int) -> np.ndarray:
        """Read `count` token ids from position `start`, scanning only the files and row groups that contain them."""
        end = start + count
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"Ids {start} to {end} are not among the {self.n_tokens} stored."
            )
        token_ids = np.empty(count, "<u4")
        for shard in range(
            bisect_right(self.shard_starts, start) - 1,
            bisect_left(self.shard_starts, end),
        ):
            local_start = start - self.shard_starts[shard]
            local_end = end - self.shard_starts[shard]
            for file_name in self.shard_files[shard]:
                blocks = self.spark.read.schema(_BLOCK_SCHEMA).parquet(
                    f"{self.folder}/{_BLOCKS_PATH}/{file_name}"
                )
                for block in blocks.where(
                    (col("offset") < local_end) & (col("end") > local_start)
                ).collect():
                    low = max(local_start, block.offset)
                    high = min(local_end, block.end)
                    token_ids[low - local_start : high - local_start] = unpack(
                        block.packed, self.bits, low - block.offset, high - low
                    )
        return token_ids


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shards: int | None = None,
    block_tokens: int = 32_768,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize each text in full, append `end_id`, and write the token ids in ascending document id order.

    Texts are range-partitioned by id into `shards` partitions in a single shuffle, and each task encodes
    and packs one partition. Every row is a document: duplicate rows are preserved, rows with the same id
    are ordered by text hash, and null ids sort first. A null or empty text is stored as just `end_id`,
    and a very long text produces an oversized block. Empty input produces an empty store. Other columns
    are ignored. The write fails if `folder` already contains a store.
    """
    spark = documents.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    bits = required_bit_width(max(vocabulary_size(definition), end_id + 1))
    broadcast_definition = spark.sparkContext.broadcast(definition)

    texts = documents.select(
        named(id_column).alias("doc_id"), whole_text(text_column).alias("text")
    )
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "doc_ids", ArrayType(texts.schema["doc_id"].dataType)
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_definition.value)
        shard = TaskContext.get().partitionId()
        offset = 0
        for sub_batch in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_texts(batch["text"], ENCODING_BYTES)
        ):
            encoded = encoder.encode(sub_batch["text"])
            lengths = encoded.value_lengths().to_numpy()
            for block in chunk_by_size(lengths + 1, block_tokens):
                token_ids = np.insert(
                    encoded[block].flatten().to_numpy(),
                    np.cumsum(lengths[block]),
                    end_id,
                )
                doc_lengths = (lengths[block] + 1).tolist()
                doc_ids = sub_batch["doc_id"][block].to_pylist()
                row = (
                    shard,
                    offset,
                    offset + len(token_ids),
                    pack(token_ids, bits),
                    doc_lengths,
                    doc_ids,
                )
                yield pa.record_batch([[value] for value in row], schema=arrow_schema)
                offset += len(token_ids)

    shards = shards or _estimate_shard_count(documents)
    sort_keys = ("doc_id", xxhash64("text"))
    blocks = (
        texts.repartitionByRange(shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_shard, schema)
    )
    blocks.write.options(**_WRITER_OPTIONS).parquet(f"{folder}/{_BLOCKS_PATH}")

    manifest = {"bits": bits, "end_id": end_id} | _build_shard_index(
        spark.read.schema(schema).parquet(f"{folder}/{_BLOCKS_PATH}")
    )
    files.write_text(spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest))
    return TokenStore.open(spark, folder)


def _build_shard_index(blocks: DataFrame) -> dict[str, list]:
    """Return each shard's start offset and file names, collecting one row per writer task."""
    shard_stats = blocks.groupBy("shard").agg(
        F.max("end"), collect_set("_metadata.file_name")
    )
    written_shards = {
        shard: (size, file_names) for shard, size, file_names in shard_stats.collect()
    }
    shards = [
        written_shards.get(shard, (0, []))
        for shard in range(max(written_shards, default=-1) + 1)
    ]
    return {
        "shard_starts": [0, *accumulate(size for size, _ in shards)],
        "shard_files": [file_names for _, file_names in shards],
    }


def _estimate_shard_count(documents: DataFrame) -> int:
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    return max(
        n_cores,
        min(
            estimate_source_bytes(documents) // _SHARD_INPUT_BYTES,
            _MAX_SHARDS_PER_CORE * n_cores,
        ),
    )
