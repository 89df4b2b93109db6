"""Fault-tolerant materialization, size estimation and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import keepsight
from keepsight.core import files

# Pickle the few executor-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(keepsight)

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8

_SMALL_ROW_GROUP_BYTES = 8 * 1024**2
_HEAVY_TASK_BYTES = 8 * 1024**2
_MAX_HEAVY_TASKS_PER_CORE = 16

# The JVM won't JIT-compile methods over 8,000 bytes, and whole-stage codegen for wide rows is slow even below that.
_FUSION_LIMITS = {
    "spark.sql.codegen.hugeMethodLimit": 8000,
    "spark.sql.codegen.maxFields": 40,
}

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_saved_limits: dict[SparkSession, list[dict[str, str | None]]] = {}
_limits_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all cluster nodes.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares."
            )
        folder = tempfile.mkdtemp(prefix="keepsight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


@cache
def _get_run_folder(spark: SparkSession, parent: str) -> str:
    return files.create_temp_folder(spark, parent, "keepsight")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder. By default, its contents are kept until application exit."""
    parent = _step_folder.get() or _get_run_folder(spark, get_shared_folder(spark))
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch folders on exit, so a long-running stream doesn't fill the disk."""
    folder = new_scratch_path(spark, "step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        files.delete_path(spark, folder)


@contextmanager
def tuned_for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to avoid slow generated methods on wide rows. Results are unaffected.

    The limits are session-wide. Contexts may overlap, and the last to exit restores the original settings.
    """
    with _limits_lock:
        _saved_limits.setdefault(spark, []).append(
            {name: spark.conf.get(name, None) for name in _FUSION_LIMITS}
        )
        for name, limit in _FUSION_LIMITS.items():
            spark.conf.set(name, min(limit, int(spark.conf.get(name))))
    try:
        yield
    finally:
        with _limits_lock:
            for name, value in _saved_limits[spark].pop().items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
            if not _saved_limits[spark]:
                del _saved_limits[spark]


def materialize(
    frame: DataFrame, *partition_columns: str, long_rows: bool = False
) -> DataFrame:
    """Write `frame` to Parquet in the shared folder and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the optimizer
    accurate size statistics. `long_rows` uses smaller row groups, since readers buffer one at a time.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    writer = (
        frame.write.option("parquet.block.size", _SMALL_ROW_GROUP_BYTES)
        if long_rows
        else frame.write
    )
    writer.parquet(path, partitionBy=list(partition_columns) or None)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared folder, preserving its partitions and their row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def estimate_source_bytes(frame: DataFrame) -> int:
    """Estimate the total stored size of the sources of `frame`. Sources of unknown size count as very large.

    This is an upper bound for plans built from filters, aggregations and joins on unique keys, whose size
    the optimizer would estimate as the product of the input sizes.
    """
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_heavy_task_count(frame: DataFrame) -> int:
    """Estimate how many small tasks keep all cores busy during compute-intensive work on `frame`."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return max(
        cores,
        min(
            estimate_source_bytes(frame) // _HEAVY_TASK_BYTES,
            _MAX_HEAVY_TASKS_PER_CORE * cores,
        ),
    )


def repartition_for_heavy_tasks(frame: DataFrame, key: str) -> DataFrame:
    """Hash-partition a materialized table into `estimate_heavy_task_count` partitions. `key` must not be skewed."""
    return frame.repartition(estimate_heavy_task_count(frame), key)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as model coefficients."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return the results in input order."""
    return parallel_map(spark, lambda action: action(), actions)
