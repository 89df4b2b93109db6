"""Shared streaming utilities: file sources, an exactly-once sink and checkpointing in the output folder.

No stream uses a watermark, because late data must update the aggregates no matter how late it arrives.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from keepsight.core import files
from keepsight.core.runtime import (
    create_local_dataframe,
    materialize,
    short_lived_scratch,
)
from keepsight.core.skew import prune_lookup, filter_by_sparse_keys, filter_by_key
from keepsight.sources.keyed_table import RETAINED_VERSIONS, KeyedTable
from keepsight.sources.schemas import TableSpec
from keepsight.sources.tables import table_path

BatchWriter = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamOptions:
    """Stream settings. Without a trigger `interval`, such as '1 minute', a stream processes available data and stops.

    Readers of the output table must finish within `retained_versions` batches.
    """

    interval: str | None = None
    files_per_batch: int = 1000
    retained_versions: int = RETAINED_VERSIONS


@dataclass(frozen=True)
class StreamJob:
    """A chain of streaming queries, each feeding the next, and a function that reads their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def stop(self) -> None:
        """Stop all queries. A restart resumes from the checkpoint."""
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for any query to terminate or fail, stop the others, and read the output."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                pass
        finally:
            self.stop()
        return self.read()


def file_source(
    spark: SparkSession, schema: StructType | str, options: StreamOptions
) -> DataStreamReader:
    """Create a file stream reader with the given schema. Sets `maxFileAge` so week-old files aren't skipped."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=options.files_per_batch, maxFileAge="36500d"
    )


def _resolve_schema(spark: SparkSession, path: str, schema: str) -> StructType:
    """Return the declared schema, preferring the types in existing files, such as timestamps or integer keys."""
    declared_schema = StructType.fromDDL(schema)
    if all(name.startswith(("_", ".")) for name in files.list_folder(spark, path)):
        return declared_schema
    stored_fields = {field.name: field for field in spark.read.parquet(path).schema}
    return StructType(
        [stored_fields.get(field.name, field) for field in declared_schema]
    )


def parquet_stream(
    spark: SparkSession, path: str, schema: str, options: StreamOptions
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    escaped_path = re.sub(
        r"[\\*?\[\]{},]",
        r"\\\g<0>",
        files.qualify_path(spark, files.require_path(spark, path, "Table")),
    )
    parent, _, name = escaped_path.rpartition("/")
    # Spark can only stream a single file if the path is a glob pattern.
    return file_source(spark, _resolve_schema(spark, path, schema), options).parquet(
        f"{parent}/{{{name}}}"
    )


def table_stream(
    spark: SparkSession, data_folder: str, spec: TableSpec, options: StreamOptions
) -> DataFrame:
    """Read one of the five tables as a typed stream."""
    return spec.typed(
        parquet_stream(
            spark, table_path(data_folder, spec.name), spec.raw_schema, options
        )
    )


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row with no columns per trigger, so batches run even if no files arrive."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select()
    )


def snapshot_lookup(lookup_df: DataFrame, output_folder: str) -> DataFrame:
    """Return a snapshot of a lookup table taken on the first run, so joins stay consistent across restarts."""
    table = KeyedTable(
        lookup_df.sparkSession, f"{output_folder}/lookup", schema=lookup_df.schema
    )
    table.upsert(lookup_df, version=0)
    return table.read()


def output_table(
    spark: SparkSession,
    output_folder: str,
    keys: Sequence[str],
    schema: StructType,
    options: StreamOptions,
    name: str = "table",
) -> KeyedTable:
    """Return a table in the stream's output folder, with one version per batch."""
    return KeyedTable(
        spark,
        f"{output_folder}/{name}",
        keys,
        schema,
        max(options.retained_versions, 1),
    )


def start(
    stream: DataFrame,
    output_folder: str,
    write_batch: BatchWriter,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to `write_batch`. Interrupted batches are replayed."""

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(stream.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch_with_cleanup)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output_folder}/checkpoint").start()


def start_upsert_stream(
    stream: DataFrame,
    output_folder: str,
    keys: Sequence[str],
    options: StreamOptions,
    known_accounts: DataFrame | None = None,
) -> StreamJob:
    """Upsert a stream's rows into an output table by `keys`.

    Rows for accounts not in `known_accounts` are filtered out here, after aggregation.
    """
    table = output_table(
        stream.sparkSession, output_folder, keys, stream.schema, options
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version():
            # Spark commits state as a batch's rows are consumed, so consume them even if they are already written.
            batch_df.write.format("noop").mode("append").save()
        elif known_accounts is None:
            table.upsert(batch_df, batch_id)
        else:
            batch_df = materialize(batch_df)
            known_account_ids = prune_lookup(
                known_accounts.select("account_id"), "account_id", batch_df
            )
            table.upsert(
                filter_by_key(batch_df, "account_id", known_account_ids), batch_id
            )

    return StreamJob([start(stream, output_folder, write_batch, options)], table.read)


def start_rebuild_stream(
    stream: DataFrame,
    aggregate_batch: Transform,
    merge_partials: Transform,
    to_partials: Transform,
    output_folder: str,
    key: str,
    options: StreamOptions,
) -> StreamJob:
    """Maintain a table that doubles as stream state, for results where new rows can replace several rows of a key.

    `aggregate_batch` reduces a batch to partial results, and `to_partials` converts the stored rows of its keys to
    the same form. `merge_partials` rebuilds those keys from both. Other keys' rows are scanned but not rewritten.
    """
    spark = stream.sparkSession
    schema = merge_partials(
        aggregate_batch(create_local_dataframe(spark, [], stream.schema))
    ).schema
    table = output_table(spark, output_folder, [key], schema, options)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_version = table.version()
        if batch_id <= committed_version:
            return
        partials_df = aggregate_batch(batch_df)
        if committed_version >= 0:
            partials_df = materialize(partials_df)
            partials_df = partials_df.unionByName(
                to_partials(filter_by_sparse_keys(table.read(), key, partials_df))
            )
        table.upsert(merge_partials(partials_df), batch_id)

    return StreamJob([start(stream, output_folder, write_batch, options)], table.read)


def start_aggregate_stream(
    stream: DataFrame,
    aggregate_batch: Transform,
    merge_partials: Transform,
    output_folder: str,
    keys: Sequence[str],
    options: StreamOptions,
    known_accounts: DataFrame | None = None,
) -> StreamJob:
    """Upsert an aggregate that needs a lookup join first, using two queries linked by an intermediate folder.

    A join inside a stateful query would shuffle the entire lookup table in every batch and could not split
    skewed keys. The first query is therefore stateless: `aggregate_batch` reduces each batch, as a static
    DataFrame, to partial sums. The second applies `merge_partials` to the stream of those sums, using the state store.
    """
    spark = stream.sparkSession
    partials_folder = f"{output_folder}/partial_sums"
    staging_folder = f"{partials_folder}/drafts"
    published_folder = f"{partials_folder}/published"
    files.make_folder(spark, published_folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Stage a batch's files once, and publish them only after all of them are written."""
        staging_path = f"{staging_folder}/{batch_id:010d}"
        if not files.exists(spark, f"{staging_path}.done"):
            aggregate_batch(batch_df).write.mode("overwrite").parquet(staging_path)
            files.write_text(spark, f"{staging_path}.done", "")
        for name in files.list_folder(spark, staging_path):
            if name.startswith("part-"):
                files.move(
                    spark, f"{staging_path}/{name}", f"{published_folder}/{name}"
                )

    schema = aggregate_batch(create_local_dataframe(spark, [], stream.schema)).schema
    totals = merge_partials(
        file_source(spark, schema, options).parquet(published_folder)
    )
    partials_query = start(stream, partials_folder, publish_batch, options)
    if not options.interval:
        partials_query.awaitTermination()
    upsert_job = start_upsert_stream(
        totals, output_folder, keys, options, known_accounts
    )
    return (
        StreamJob([partials_query, *upsert_job.queries], upsert_job.read)
        if options.interval
        else upsert_job
    )
