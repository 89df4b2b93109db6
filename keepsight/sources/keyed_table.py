"""A versioned Parquet table with atomic upserts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from keepsight.core import files
from keepsight.core.reshape import union_by_name
from keepsight.core.runtime import create_local_dataframe
from keepsight.core.skew import filter_by_sparse_keys
from keepsight.functions.names import named

# Once a table has this many layers, the next upsert compacts the small, recent ones.
MAX_LAYERS = 16

# Default number of versions for which a layer stays readable after it has been compacted.
RETAINED_VERSIONS = 32

_COMMIT_SUFFIX = ".done"
_CHANGES = "changes"


class _Layer(NamedTuple):
    """A folder holding the changes from version `first` through `version`."""

    version: int
    first: int

    @classmethod
    def named(cls, name: str) -> "_Layer":
        version, suffix = name.split("-")
        return cls(
            int(version), int({_CHANGES: version, "whole": 0}.get(suffix, suffix))
        )

    @property
    def name(self) -> str:
        suffix = _CHANGES if self.first == self.version else self.first or "whole"
        return f"{self.version:010d}-{suffix}"


class KeyedTable:
    """A merge-on-read table of versioned layers, where a key's rows in a later layer replace its earlier ones.

    An upsert writes only the changed rows and is committed by a marker file next to its folder. A table
    without keys is append-only. Layers are compacted as they accumulate, but a large layer is rewritten
    only after as many bytes have changed, which keeps compaction cost proportional to the changes.

    Committed layers are immutable. Layers that this instance wrote and later compacted are deleted
    after `retained_versions`, which gives active readers time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        retained_versions: int = RETAINED_VERSIONS,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = schema
        self._retained_versions = retained_versions
        self._written: set[_Layer] = set()

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((layer.version for layer in self._layers()), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a retained version, by default the latest."""
        layers = self._live_layers(version)
        if layers and layers[0].first == 0:
            return self._merged(layers)
        if layers or version is not None or self._schema is None:
            raise FileNotFoundError(
                f"The table at {self._path} has no such version, or has never been written."
            )
        return create_local_dataframe(self._spark, [], self._schema)

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert rows as the given version, by default the next. Key matching is null-safe.

        This is a no-op if the version is already committed, so replaying a batch after a restart
        creates no duplicates.
        """
        layers = self._live_layers()
        next_version = layers[-1].version + 1 if layers else 0
        if version is not None and version < next_version:
            return
        layer = _Layer(next_version if version is None else version, next_version)
        self._write(changes_df, layer)
        if len(layers) >= MAX_LAYERS:
            layers_to_compact = self._worth_merging([*layers, layer])
            layer = layer._replace(first=layers_to_compact[0].first)
            self._write(self._merged(layers_to_compact), layer)
        self._finish(layer)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write `rows` as a full snapshot at `version`, unless that version is already committed."""
        if version > self.version():
            self._write(rows, _Layer(version, 0))
            self._finish(_Layer(version, 0))

    def _finish(self, layer: _Layer) -> None:
        files.write_text(self._spark, self._folder(layer) + _COMMIT_SUFFIX, "")
        self._remove_expired(layer.version - self._retained_versions)

    def _folder(self, layer: _Layer) -> str:
        return f"{self._path}/{layer.name}"

    def _layers(self) -> list[_Layer]:
        names = files.list_folder(self._spark, self._path)
        return [
            _Layer.named(name.removesuffix(_COMMIT_SUFFIX))
            for name in names
            if name.endswith(_COMMIT_SUFFIX)
        ]

    def _live_layers(self, version: int | None = None) -> list[_Layer]:
        """Return the layers that make up a version, oldest first."""
        live: list[_Layer] = []
        for layer in reversed(self._layers()):
            if (
                layer.version == live[0].first - 1
                if live
                else version is None or layer.version <= version
            ):
                live.insert(0, layer)
        return live

    def _worth_merging(self, layers: list[_Layer]) -> list[_Layer]:
        """Select at least two layers to compact, from the oldest one no larger than all later ones combined."""
        sizes = [
            files.get_folder_size(self._spark, self._folder(layer)) for layer in layers
        ]
        start_indices = (
            i for i in range(len(layers) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return layers[next(start_indices, -2) :]

    def _remove_expired(self, oldest_version: int) -> None:
        live_layers = self._live_layers(oldest_version)
        for layer in [
            layer
            for layer in self._written
            if layer.version <= oldest_version and layer not in live_layers
        ]:
            files.delete_path(self._spark, self._folder(layer) + _COMMIT_SUFFIX)
            files.delete_path(self._spark, self._folder(layer))
            self._written.remove(layer)

    def _write(self, rows: DataFrame, layer: _Layer) -> None:
        rows.write.mode("overwrite").parquet(self._folder(layer), compression="zstd")
        self._schema = rows.schema
        self._written.add(layer)

    def _scan(self, *layers: _Layer) -> DataFrame:
        reader = (
            self._spark.read
            if self._schema is None
            else self._spark.read.schema(self._schema)
        )
        return reader.parquet(*map(self._folder, layers))

    def _merged(self, layers: Sequence[_Layer]) -> DataFrame:
        """Merge layers given oldest first. The large base layer is only filtered; the smaller deltas are ranked."""
        if not self._keys or len(layers) == 1:
            return self._scan(*layers)
        base_df, *delta_dfs = map(self._scan, layers)
        latest_df = changes_df = union_by_name(
            df.withColumn("_age", lit(age))
            for age, df in enumerate(reversed(delta_dfs))
        )
        if len(delta_dfs) > 1:
            rank = F.rank().over(Window.partitionBy(*self._keys).orderBy("_age"))
            latest_df = changes_df.withColumn("_rank", rank).filter("_rank = 1")
        key = struct(*self._keys).alias("_key")
        unchanged_df = filter_by_sparse_keys(
            base_df.select("*", key), "_key", changes_df.select(key), how="anti"
        )
        return union_by_name([unchanged_df, latest_df]).select(
            *map(named, base_df.columns)
        )
