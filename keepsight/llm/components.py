"""Local and distributed connected components."""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, when

from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join

EDGE_BATCH_SIZE = 500_000


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place. On entry and exit, `labels` maps each index to the smallest in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels[:] = compressed


def build_star_edges(node_ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the root its label indexes. `node_ids` must be sorted ascending."""
    is_non_root = labels != np.arange(len(node_ids))
    return pa.record_batch(
        {"high": node_ids[is_non_root], "low": node_ids[labels[is_non_root]]}
    )


def find_connected_components(
    links: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges with `high` > `low`.

    Root nodes are omitted. Each task first contracts its edges locally, `batch_size` at a time. Large-star
    and small-star steps (Kiveris et al., 2014) then alternate until neither changes an edge. The edge count
    never grows, and even long chains converge in a few steps. Each step is an aggregation and a salted
    join, so no single task collects all neighbours of a high-degree node.
    """
    links = materialize(
        _contract_edges(links.select("high", "low").distinct(), batch_size)
    )
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        links = materialize(
            next(steps)(links)
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        unchanged_steps = unchanged_steps + 1 if links.filter("moved").isEmpty() else 0
    return links.select(col("high").alias("node"), col("low").alias("root"))


def _contract_edges(links: DataFrame, batch_size: int) -> DataFrame:
    """Replace each batch of edges with star graphs that have the same connected components."""

    def contract_batch(edges: np.ndarray) -> pa.RecordBatch:
        node_ids, node_indices = np.unique(edges, return_inverse=True)
        labels = np.arange(len(node_ids))
        union_components(labels, *node_indices.reshape(2, -1))
        return build_star_edges(node_ids, labels)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.hstack(
                [edge_buffer, [column.to_numpy() for column in batch.columns]]
            )
            while edge_buffer.shape[1] >= batch_size:
                yield contract_batch(edge_buffer[:, :batch_size])
                edge_buffer = edge_buffer[:, batch_size:]
        if edge_buffer.size:
            yield contract_batch(edge_buffer)

    return links.mapInArrow(contract_partition, "high long, low long")


def _find_min_neighbours(links: DataFrame, node_column: str) -> DataFrame:
    return links.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        links, _find_min_neighbours(links, "low"), "low", how="left"
    )
    return joined_df.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    moved = col("low") != col("lowest")
    return lookup_join(links, _find_min_neighbours(links, "high"), "high").select(
        when(moved, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        moved.alias("moved"),
    )
