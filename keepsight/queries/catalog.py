"""Look up built-in queries by name, for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keepsight.queries import (
    evaluation,
    exploration,
    features,
    ingestion,
    models,
    preparation,
    retention,
    snapshots,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    snapshots,
    features,
    exploration,
    retention,
    preparation,
    models,
    evaluation,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
