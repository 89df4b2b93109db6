"""Verify the integrity of delivered files against a SHA-256 manifest."""

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    sha2,
    upper,
    when,
)

from keepsight.core import files
from keepsight.core.ordering import with_positions
from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.coercion import WHITE_SPACE

_ENTRY_PATTERN = rf"(?s)\A(?!#){WHITE_SPACE}*+([^{WHITE_SPACE}]++){WHITE_SPACE}*+(.*)"
_CHUNK_BYTES = 4 * 1024**2


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest file as rows of `line_text` with a 1-based `line_id`."""
    lines = spark.read.text(files.require_path(spark, path, "Manifest")).select(
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("line_order"),
    )
    return with_positions(lines, [], ["block_start", "line_order"]).selectExpr(
        "position + 1 AS line_id", "line_text"
    )


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Parse each line into `file_path` and an uppercase `expected_hash`, skipping blank lines and comments."""
    return lines.where(col("line_text").rlike(_ENTRY_PATTERN)).select(
        "line_id",
        nullif(regexp_extract("line_text", _ENTRY_PATTERN, 2), lit("")).alias(
            "file_path"
        ),
        upper(regexp_extract("line_text", _ENTRY_PATTERN, 1)).alias("expected_hash"),
    )


def archive_hashes(archive: DataFrame) -> DataFrame:
    """Compute the SHA-256 `actual_hash` of every file in an archive table."""
    return archive.select(
        "file_path", upper(sha2("file_text", 256)).alias("actual_hash")
    )


def _file_hash(filesystem: fs.FileSystem, path: str) -> str | None:
    if not filesystem.get_file_info(path).is_file:
        return None
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest().upper()


def folder_hashes(entries: DataFrame, folder: str) -> DataFrame:
    """Compute the `actual_hash` of each listed file under a folder, or null if the file is missing.

    Tasks stream the files directly because Spark's `binaryFile` source loads each file into memory,
    rejects files over 2 GiB, and skips empty files and markers such as `_READY`.
    """
    spark = entries.sparkSession
    uri = files.to_arrow_uri(spark, folder)

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.assign(
                actual_hash=[
                    _file_hash(filesystem, f"{root}/{path}")
                    for path in batch["file_path"]
                ]
            )

    paths = entries.select("file_path").where("file_path IS NOT NULL").distinct()
    repartitioned_paths = paths.repartition(
        4 * spark.sparkContext.defaultParallelism, "file_path"
    )
    return materialize(
        repartitioned_paths.mapInPandas(
            hash_batches, "file_path string, actual_hash string"
        )
    )


def audit_checksums(entries: DataFrame, hashes: DataFrame) -> DataFrame:
    """Join manifest entries to the actual file hashes and add a `status` of OK, MISMATCH or MISSING."""
    status = (
        when(isnull("actual_hash"), "MISSING")
        .when(col("actual_hash") == col("expected_hash"), "OK")
        .otherwise("MISMATCH")
    )
    joined = lookup_join(entries, hashes, "file_path", how="left")
    return joined.select(
        "line_id", "file_path", "expected_hash", "actual_hash", status.alias("status")
    )


def audit_passed(audit_results: DataFrame) -> bool:
    """Return whether every listed file exists and matches its expected hash."""
    return audit_results.where("status != 'OK'").isEmpty()
