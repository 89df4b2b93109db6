"""Track delivered files so that each is processed exactly once, even across restarts."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keepsight.core.runtime import materialize
from keepsight.sources.deliveries import Deliveries
from keepsight.sources.keyed_table import KeyedTable


class Ledger:
    """A write-ahead log of ingested table files and the output version that each was assigned to.

    Files are logged before they are processed, so an interrupted job can replay the same batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = KeyedTable(spark, path)

    def batches(
        self,
        deliveries: Deliveries,
        committed_version: int,
        max_files: int | None = None,
    ) -> Iterator[tuple[int, Deliveries]]:
        """Yield pending versions with their files: any uncommitted batch first, then files not yet logged.

        The caller must commit each version before requesting the next.
        """
        version = self._entries.version()
        if version > committed_version:
            yield version, deliveries.only(
                materialize(self._entries.read().filter(col("version") == version))
            )
        version = max(version, committed_version)
        while not (new_files := self._new_files(deliveries, max_files)).isEmpty():
            version += 1
            self._entries.upsert(new_files.withColumn("version", lit(version)), version)
            yield version, deliveries.only(new_files)
            if max_files is None:
                return

    def _new_files(self, deliveries: Deliveries, max_files: int | None) -> DataFrame:
        new_files = deliveries.table_files()
        if self._entries.version() >= 0:
            new_files = new_files.join(self._entries.read(), "file_path", "anti")
        return materialize(
            new_files
            if max_files is None
            else new_files.orderBy("file_path").limit(max_files)
        )
