"""List and read the files of a drop folder inside Spark tasks.

Spark's file sources skip empty files and names that start with an underscore or a dot, and they can't
read only the paths listed in a DataFrame. No delivered file may be missed, so both steps run in tasks.
"""

import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepsight.sources.csv_records import (
    MAX_QUOTED_LENGTH,
    QUOTED_FIELD_PATTERN,
    RECORD_PATTERN,
    RECORDS_PER_CHUNK,
)

# Maximum number of characters needed to determine whether a quote opens a quoted field.
_LOOKAHEAD = 2 * MAX_QUOTED_LENGTH + 2
_TASKS_PER_CORE = 2

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "delivered_at": pa.timestamp("us"),
        "is_file": pa.bool_(),
    }
)


def list_files(spark: SparkSession, uri: str, suffix: str) -> DataFrame:
    """Recursively list the relative `file_path` and `delivered_at` of every file with the given suffix.

    A single task lists the root folder, and its subfolders are then listed in parallel.
    """

    def list_entries(subfolder: str, recursive: bool) -> pa.RecordBatch:
        filesystem, root = fs.FileSystem.from_uri(uri)
        root = root.rstrip("/") + "/"
        entries = filesystem.get_file_info(
            fs.FileSelector(root + subfolder, recursive=recursive)
        )
        entries = [
            entry
            for entry in entries
            if entry.type == fs.FileType.Directory or entry.path.endswith(suffix)
        ]
        paths = [entry.path.removeprefix(root) for entry in entries]
        is_file = [entry.is_file for entry in entries]
        return pa.record_batch(
            [paths, [(entry.mtime_ns or 0) // 1000 for entry in entries], is_file],
            schema=_LISTING_SCHEMA,
        )

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            yield from (
                list_entries(entry["file_path"], True)
                for entry in batch.to_pylist()
                if not entry["is_file"]
            )

    schema = "file_path string, delivered_at timestamp_ntz, is_file boolean"
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        lambda batches: (list_entries("", False) for _ in batches), schema
    )
    return (
        _repartition_files(top_level_df)
        .mapInArrow(expand_subfolders, schema)
        .where("is_file")
        .drop("is_file")
    )


def read_chunks(
    files_df: DataFrame, uri: str, first_well_formed: int | None = None
) -> DataFrame:
    """Read the records of the listed files in chunks, so task memory is bounded regardless of file size.

    If `first_well_formed` is set, each file yields a single chunk with its header and that many
    well-formed records, and the rest of the file is not read.
    """
    chunk_schema = StructType.fromDDL(
        "header_text string, first_position long, texts array<string>"
    )
    schema = StructType([*files_df.schema, *chunk_schema])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for file in (file for batch in batches for file in batch.to_pylist()):
            stream = filesystem.open_input_stream(
                f"{root}/{file['file_path']}", compression=None
            )
            with io.TextIOWrapper(
                stream, "utf-8-sig", "replace", newline=""
            ) as text_stream:
                for chunk in _runs(split_records(text_stream), first_well_formed):
                    yield pa.RecordBatch.from_pylist([file | chunk], arrow_schema)

    return _repartition_files(files_df).mapInArrow(read_partition, schema)


def split_records(
    text_stream: io.TextIOBase, lookahead: int = _LOOKAHEAD
) -> Iterator[str]:
    """Yield the matches of `RECORD_PATTERN` incrementally, with the same result as matching the full text."""
    pattern, buffer = re.compile(RECORD_PATTERN), ""
    while block := text_stream.read(2 * lookahead):
        buffer += block
        consumed = 0
        for match in pattern.finditer(buffer):
            if match.end() > len(buffer) - lookahead:
                break
            consumed = match.end()
            yield match[0]
        buffer = buffer[consumed:]
    yield from (match[0] for match in pattern.finditer(buffer))


def _runs(records: Iterator[str], first_well_formed: int | None) -> Iterator[dict]:
    header = next(records, None)
    if header is None:
        return
    if first_well_formed is None:
        all_records = chain([header], records)
        chunks: Iterable[list[str]] = iter(
            lambda: list(islice(all_records, RECORDS_PER_CHUNK)), []
        )
    else:
        well_formed = (
            record
            for record in records
            if _count_separators(record) <= _count_separators(header)
        )
        chunks = [[header, *islice(well_formed, first_well_formed)]]
    for chunk_index, texts in enumerate(chunks):
        yield {
            "header_text": header,
            "first_position": chunk_index * RECORDS_PER_CHUNK,
            "texts": texts,
        }


def _count_separators(record: str) -> int:
    return re.sub(QUOTED_FIELD_PATTERN, "", record).count(",")


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by path with an explicit partition count, since the listing is tiny compared to the files."""
    spark = files_df.sparkSession
    return files_df.repartition(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "file_path"
    )
