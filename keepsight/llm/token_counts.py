"""Token counting with a cache that avoids re-encoding a text with the same tokenizer.

The cache is an append-only Parquet table of (`digest`, `n_tokens`), partitioned by tokenizer version.
Concurrent runs may append duplicate entries for a text, but those entries hold the same count.
"""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from keepsight.core import files
from keepsight.core.runtime import create_local_dataframe, materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.names import named
from keepsight.llm.encoding import ENCODING_BYTES, Encoder, read_tokenizer_definition
from keepsight.llm.rows import compound_key, apply_row_selection
from keepsight.llm.texts import chunk_texts, whole_text

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"


def tokenizer_version(definition: str) -> str:
    """Return a digest of the tokenizer definition and the `tokenizers` library version."""
    return hashlib.sha256(
        f"{tokenizers.__version__}\n{definition}".encode()
    ).hexdigest()


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    cache_folder: str,
    *,
    normalize: Callable[[Column], Column] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and the cache hit flag `cached` for each input row.

    Texts are normalized before hashing and tokenization. By default this only replaces nulls with empty
    strings and repairs invalid UTF-8, so counts reflect the full original text. `normalize` adds further
    steps, such as `F.lower` for a case-insensitive tokenizer, so that more texts share a cache entry.

    The cache lookup uses digests only. For each cache miss, one row is then fetched and encoded.
    Rows with null or duplicate ids are counted like any other. Empty input produces an empty result and
    adds no cache entries. Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    partition_path = f"{cache_folder}/tokenizer={tokenizer_version(definition)}"

    text = whole_text(text_column)
    texts = documents.select(
        named(id_column).alias("doc_id"),
        octet_length(text).cast("long").alias("n_bytes"),
        (coalesce(normalize(text), lit("")) if normalize else text).alias("text"),
    ).withColumn("digest", unhex(sha2("text", 256)))
    digests = materialize(texts.drop("text"))

    # Deduplicate by digest, keeping the smallest id. Both steps use partial aggregation before the shuffle.
    id_counts = digests.groupBy("digest", "doc_id").agg(count("*").alias("rows"))
    distinct_digests = id_counts.groupBy("digest").agg(
        F.min(struct("doc_id", "rows")).alias("first")
    )
    cached_counts = (
        _entries(spark, partition_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    lookup_results = materialize(distinct_digests.join(cached_counts, "digest", "left"))

    key = compound_key(col("first.doc_id"), "digest").alias("key")
    misses = lookup_results.filter(isnull("n_tokens")).select(
        key, "first.rows", lit(1).alias("copies")
    )
    uncached_texts = apply_row_selection(
        texts, compound_key("doc_id", "digest"), misses
    )
    new_counts = materialize(
        uncached_texts.select(
            "digest", _make_token_count_udf(spark, definition)("text").alias("n_tokens")
        )
    )
    if not new_counts.isEmpty():
        new_counts.write.mode("append").parquet(partition_path)

    hits = lookup_results.filter(isnotnull("n_tokens")).select(
        "digest", "n_tokens", lit(True).alias("cached")
    )
    counts = hits.unionByName(new_counts.withColumn("cached", lit(False)))
    return lookup_join(digests, counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _entries(spark: SparkSession, partition_path: str) -> DataFrame:
    if files.exists(spark, partition_path):
        return spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(partition_path)
    return create_local_dataframe(spark, [], _CACHE_ENTRY_SCHEMA)


def _make_token_count_udf(
    spark: SparkSession, definition: str
) -> Callable[..., Column]:
    broadcast_definition = spark.sparkContext.broadcast(definition)

    @arrow_udf("long")
    def compute_token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(broadcast_definition.value)
        for texts in batches:
            for chunk in chunk_texts(texts, ENCODING_BYTES):
                yield encoder.encode(texts[chunk]).value_lengths().cast(pa.int64())

    return compute_token_counts
