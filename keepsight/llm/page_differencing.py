"""Extract main text by diffing each page against a partner page with a nearby URL on the same host.

Nearby pages on a host share a template. Their text lines are aligned by longest common subsequence,
and the shared lines are removed. The markup then corrects the two kinds of error that diffing makes:
paragraphs marked as article content are kept even if the partner also has them, and marked boilerplate,
such as adverts and reader comments, is removed even if it varies between pages.

Pages are parsed twice to avoid persisting their text: first for the line hashes used to select partners,
then for the text itself. The text is shuffled once, into balanced URL range partitions, so a large host is
spread over many tasks. The result doesn't depend on the partition boundaries.
"""

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from keepsight.core.runtime import estimate_heavy_task_count, materialize
from keepsight.core.skew import filter_by_key, lookup_join
from keepsight.functions.names import named
from keepsight.llm.alignment import find_lcs_indices
from keepsight.llm.html_lines import FURNITURE, PROSE, extract_lines
from keepsight.llm.page_partners import find_partners
from keepsight.llm.rows import with_struct_fields
from keepsight.llm.texts import make_text_udf, whole_text

# Scheme and credentials, then the host with its port, then the path with its query.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#\s\x00]*)([^#\x00]*)"
)
_SEPARATOR = "\0"
_PAGE_BATCH_SIZE = 64


def extract_main_text(
    pages: DataFrame,
    *,
    ranges: int | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each input row's `page_id`, `url`, `text`, `partner_id`, and `n_shared_lines` with that partner.

    `text` contains the remaining blocks in page order, separated by blank lines. The partner is a page on
    the same host, at any distance, that shares lines with the page but at most half of its text. A page with
    more overlap may be a near duplicate, and is used only if no page on the host has less. Duplicates count
    as one page, at the first of their URLs, and all get the same text. A page without a partner, such as
    one with a null URL, is filtered by its markup alone.

    Null HTML is treated as empty and yields empty text. Long pages are parsed and aligned in full. Duplicate
    rows and null ids are preserved. Empty input returns an empty result. Other columns are ignored.
    """
    keyed_df = pages.select(
        named(id_column).alias("page_id"),
        named(url_column).cast("string").alias("url"),
        _sort_key(id_column, url_column).alias("key"),
        whole_text(html_column).alias("html"),
    )
    boundaries = _find_range_boundaries(
        keyed_df.select("key"), ranges or estimate_heavy_task_count(pages)
    )
    broadcast_boundaries = pages.sparkSession.sparkContext.broadcast(boundaries)
    range_id_udf = make_text_udf(
        lambda: lambda keys: [
            bisect_right(broadcast_boundaries.value, key) for key in keys
        ],
        "int",
    )
    ranged_df = keyed_df.withColumns(
        {"range": range_id_udf("key"), "html_hash": xxhash64("html")}
    )

    compress_udf = make_text_udf(
        lambda: lambda htmls: list(map(_compress_lines, htmls)),
        "struct<packed: binary, marks: array<byte>>",
    )
    texts_df = with_struct_fields(ranged_df, compress_udf("html")).drop("html")
    combined_df = texts_df.unionByName(
        _get_partner_lines(ranged_df, len(boundaries) + 1), allowMissingColumns=True
    )
    sort_columns = "key", "html_hash", col("packed").isNotNull()
    sorted_df = combined_df.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions(*sort_columns)

    added_fields = StructType.fromDDL("text string, n_shared_lines int").add(
        "partner_id", keyed_df.schema["page_id"].dataType
    )
    schema = StructType([*keyed_df.schema[:2], *added_fields])
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _PAGE_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _PAGE_BATCH_SIZE)
        )
        results = _diff_pages(row for chunk in chunks for row in chunk.to_pylist())
        while rows := list(islice(results, _PAGE_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return sorted_df.mapInArrow(extract_partition, schema)


def _sort_key(id_column: str, url_column: str) -> Column:
    """Build a string key from host, path and id that sorts identically in Spark and Python."""
    host, path = (
        regexp_extract(whole_text(url_column), _URL_PATTERN, group) for group in (1, 2)
    )
    return concat_ws(_SEPARATOR, lower(host), path, whole_text(id_column))


def _find_range_boundaries(keys: DataFrame, num_ranges: int) -> list[str]:
    """Return boundaries that split the sorted keys into balanced ranges. Collects only one key per partition."""
    min_keys_df = (
        keys.repartitionByRange(num_ranges, "key")
        .groupBy(spark_partition_id())
        .agg(F.min("key").alias("key"))
    )
    return sorted(row.key for row in min_keys_df.collect())[1:]


def _get_partner_lines(pages: DataFrame, ranges: int) -> DataFrame:
    """Return `partner_id` and the `partner_lines` hashes, keyed by each page's `range`, `key` and `html_hash`."""
    host, address = (
        substring_index("key", _SEPARATOR, num_parts) for num_parts in (1, 2)
    )
    outline_udf = make_text_udf(
        lambda: lambda htmls: list(map(_build_outline, htmls)),
        "struct<lines: array<long>, sizes: array<int>>",
    )
    parsed_df = with_struct_fields(pages.where(host != ""), outline_udf("html")).drop(
        "url", "html"
    )
    sorted_df = parsed_df.repartitionById(ranges, "range").sortWithinPartitions(
        "key", "html_hash"
    )
    indexed_df = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id())
    )
    outlines_df = indexed_df.withColumns(
        {"host": xxhash64(host), "content": xxhash64("lines", "sizes")}
    )

    canonical_df = materialize(
        outlines_df.groupBy("host", "content").agg(F.min("place").alias("place"))
    )
    deduplicated_df = filter_by_key(outlines_df, "place", canonical_df)
    partners_df = find_partners(
        deduplicated_df.withColumns(
            {"address": address, "lines": array_distinct("lines")}
        )
    )
    partner_lines_df = indexed_df.select("place", "page_id", "lines").toDF(
        "partner", "partner_id", "partner_lines"
    )
    lookup_df = materialize(
        canonical_df.join(partners_df, "place")
        .join(partner_lines_df, "partner")
        .drop("place", "partner")
    )
    paired_df = lookup_join(outlines_df, lookup_df, "host", "content")
    return materialize(
        paired_df.select("range", "key", "html_hash", "partner_id", "partner_lines")
    )


def _hash_lines(lines: list[str]) -> list[int]:
    return [xxh3_64_intdigest(line.encode()) - 2**63 for line in lines]


def _build_outline(html: str) -> tuple[list[int], list[int]]:
    """Return the hash of every line and the total non-boilerplate text length of each distinct line."""
    lines, labels = extract_lines(html)
    hashes, sizes = _hash_lines(lines), Counter()
    for line_hash, line, label in zip(hashes, lines, labels, strict=True):
        sizes[line_hash] += 0 if label == FURNITURE else len(line)
    return hashes, list(sizes.values())


def _compress_lines(html: str) -> tuple[bytes, list[int]]:
    """Return the compressed lines and their labels. zlib compresses better than the shuffle codec."""
    lines, labels = extract_lines(html)
    return zlib.compress("\n".join(lines).encode()), labels


def _diff_pages(rows: Iterable[dict]) -> Iterator[dict]:
    """Yield the diff result for each page. The row with its partner's lines, if any, must directly precede it."""
    partners = {}
    for row in rows:
        page_key = row["key"], row["html_hash"]
        if row["packed"] is None:
            partners = {page_key: (row["partner_id"], row["partner_lines"])}
        else:
            yield _diff_page(row, *partners.get(page_key, (None, [])))


def _diff_page(page: dict, partner_id: object, partner_lines: list[int]) -> dict:
    lines = zlib.decompress(page["packed"]).decode().splitlines()
    shared_indices = set(find_lcs_indices(_hash_lines(lines), partner_lines))
    content_lines = [
        line
        for index, (line, label) in enumerate(zip(lines, page["marks"], strict=True))
        if (index not in shared_indices or label == PROSE) and label != FURNITURE
    ]
    return page | {
        "text": "\n\n".join(content_lines),
        "n_shared_lines": len(shared_indices),
        "partner_id": partner_id,
    }
