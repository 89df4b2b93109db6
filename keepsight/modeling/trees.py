"""Array representation of a fitted random forest for vectorized batch scoring, one tree at a time.

Spark traverses all trees for each row, which in a large forest causes a CPU cache miss at nearly
every node. Here each distinct split is evaluated once per batch, however many trees use it. Votes
are summed in Spark's order, so the scores are bitwise identical to Spark's.
The forest, whose size is bounded by its hyperparameters, is sent to every task, so no rows are shuffled.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from keepsight.core.runtime import new_scratch_path

_node_table_cache: WeakKeyDictionary[PipelineModel, list[pd.DataFrame]] = (
    WeakKeyDictionary()
)


def is_forest(model: PipelineModel) -> bool:
    """Return whether the final pipeline stage is a random forest."""
    return isinstance(model.stages[-1], RandomForestClassificationModel)


def node_tables(spark: SparkSession, model: PipelineModel) -> list[pd.DataFrame]:
    """Return each tree's nodes sorted by id, read from Spark's saved model data. A leaf's children are -1."""
    if model in _node_table_cache:
        return _node_table_cache[model]
    path = new_scratch_path(spark, "forest")
    model.stages[-1].save(path)
    nodes = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID AS tree",
            "id",
            "leftChild AS left",
            "rightChild AS right",
            "split.featureIndex AS column",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
            "impurityStats[0] + impurityStats[1] AS weight",
            "if(weight > 0, impurityStats[0] / weight, 0) AS retained_share",
            "if(weight > 0, impurityStats[1] / weight, 0) AS churn_share",
        )
        .toArrow()
        .to_pandas()
    )
    design = model.stages[0].design
    categorical_names = {column.name for column in design.categorical}
    # Map each design column to its input feature index and category level (-1 if not categorical).
    column_sources = [
        (feature_idx, level if name in categorical_names else -1)
        for feature_idx, (name, span) in enumerate(design.spans().items())
        for level in range(len(span))
    ]
    nodes[["code", "level"]] = np.array(column_sources)[nodes["column"]]
    return _node_table_cache.setdefault(
        model, [tree for _, tree in nodes.sort_values("id").groupby("tree")]
    )


def prune_to_depth(nodes: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Prune a tree from `node_tables` to `depth`. Like Spark, merge sibling leaves with the same prediction."""
    left = nodes["left"].to_numpy(copy=True)
    right = nodes["right"].to_numpy(copy=True)
    predicts_churn = (
        nodes["churn_share"].to_numpy() > nodes["retained_share"].to_numpy()
    )

    def try_collapse_to_leaf(node: int, remaining_depth: int) -> bool:
        if left[node] >= 0 and remaining_depth:
            child_is_leaf = [
                try_collapse_to_leaf(child, remaining_depth - 1)
                for child in (left[node], right[node])
            ]
            if (
                not all(child_is_leaf)
                or predicts_churn[left[node]] != predicts_churn[right[node]]
            ):
                return False
        left[node] = right[node] = -1
        return True

    try_collapse_to_leaf(0, depth)
    return nodes.assign(left=left, right=right)


class Tree(NamedTuple):
    """A decision tree as per-node arrays. A row goes right if its value of feature `code` is in (`low`, `high`].

    The first `split_count` nodes are internal nodes, and the rest are leaves.
    `children` holds each node's right and then its left child, and a leaf is its own child.
    `votes` is complex (real for retained, imaginary for churned), so one addition accumulates both classes.
    """

    code: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    votes: np.ndarray
    depth: int
    split_count: int

    @classmethod
    def of(cls, nodes: pd.DataFrame) -> "Tree":
        """Build a tree from one of the tables returned by `node_tables`."""
        children = np.column_stack([nodes["right"], nodes["left"]])
        frontier = np.array([0])
        splits = []
        leaves = []
        depth = -1
        while frontier.size:
            is_split = children[frontier, 0] >= 0
            splits.extend(frontier[is_split])
            leaves.extend(frontier[~is_split])
            frontier = children[frontier[is_split]].ravel()
            depth = depth + 1
        order = np.array(splits + leaves)
        new_indices = np.zeros(len(nodes), np.intp)
        new_indices[order] = np.arange(len(order))
        feature_idx, level, threshold = (
            nodes[name].to_numpy()[order] for name in ("code", "level", "threshold")
        )
        return cls(
            feature_idx,
            np.where(level < 0, threshold, level - 1),
            np.where(level < 0, np.inf, level),
            new_indices[
                np.where(children[order] < 0, order[:, None], children[order])
            ].ravel(),
            (nodes["retained_share"].to_numpy() + 1j * nodes["churn_share"].to_numpy())[
                order
            ],
            depth,
            len(splits),
        )

    def leaves(self, left_masks: np.ndarray, n_rows: int) -> np.ndarray:
        """Return each row's leaf index, given one packed bitmask per split marking the rows that go left."""
        decisions = np.unpackbits(left_masks, axis=1, count=n_rows)
        row_indices = np.arange(n_rows)
        nodes = np.zeros_like(row_indices)
        for _ in range(self.depth):
            nodes = self.children.take(
                2 * nodes + decisions.take(n_rows * nodes + row_indices, mode="clip")
            )
        return nodes


class Forest(NamedTuple):
    """Trees with their distinct (code, low, high) `splits`. `places` holds each tree's indices into `splits`."""

    trees: Sequence[Tree]
    splits: np.ndarray
    places: list[np.ndarray]

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> "Forest":
        """Build a forest with deduplicated splits. Each column has few candidate thresholds, so most splits repeat."""
        splits = [
            np.column_stack([tree.code, tree.low, tree.high])[: tree.split_count]
            for tree in trees
        ]
        unique_splits, inverse = np.unique(
            np.concatenate(splits), axis=0, return_inverse=True
        )
        return cls(
            trees,
            unique_splits,
            np.split(inverse.ravel(), np.cumsum([len(s) for s in splits])[:-1]),
        )

    def left_turns(self, features: np.ndarray) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each tree with one packed bitmask per split marking the accounts in a `code_matrix` that go left."""
        masks = np.empty((len(self.splits), (features.shape[1] + 7) // 8), np.uint8)
        for split_idx, (feature_idx, low, high) in enumerate(self.splits.tolist()):
            masks[split_idx] = np.packbits(
                (features[int(feature_idx)] <= low)
                | (features[int(feature_idx)] > high)
            )
        return (
            (tree, masks[split_indices])
            for tree, split_indices in zip(self.trees, self.places, strict=True)
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the mean churn probability across trees for each account in a `code_matrix`."""
        n_rows = features.shape[1]
        return _churn_probability(
            sum(
                tree.votes.take(tree.leaves(masks, n_rows))
                for tree, masks in self.left_turns(features)
            )
        )


def _churn_probability(votes: np.ndarray) -> np.ndarray:
    return votes.imag / (votes.real + votes.imag)


def extract_trees(spark: SparkSession, model: PipelineModel) -> list[Tree]:
    """Return a fitted forest's trees in order."""
    return [Tree.of(nodes) for nodes in node_tables(spark, model)]


def code_matrix(codes: pa.Array) -> np.ndarray:
    """Convert a non-empty batch of encoded features to a matrix of shape (features, accounts)."""
    return np.ascontiguousarray(codes.flatten().to_numpy().reshape(len(codes), -1).T)


def forest_score(trees: Sequence[Tree], codes: Column) -> Column:
    """Return the mean churn probability across trees for an array column of encoded features."""
    forest = Forest.of(trees)

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(forest.scores(code_matrix(batch)))

    return arrow_udf(score_batch, "double")(codes)


def permuted_scores(
    forest: Forest, original: np.ndarray, permuted: np.ndarray
) -> np.ndarray:
    """Score `original`, taking feature i from `permuted` in output row i. The last row is the unpermuted baseline.

    Permuting a feature matters only where it changes the decision path, so only diverging paths are re-traversed.
    """
    n_features, n_rows = original.shape
    row_indices = np.arange(n_rows)
    votes = np.zeros((n_features + 1, n_rows), complex)
    for tree, masks in forest.left_turns(np.hstack([original, permuted])):
        # Leaves have no bitmask. Both children of a leaf point back to it, so a clipped lookup is harmless.
        decisions = np.unpackbits(masks, axis=1, count=2 * n_rows)
        nodes = np.zeros_like(row_indices)
        alt_nodes = alt_features = alt_rows = row_indices[:0]
        for _ in range(tree.depth):
            flat_idx = (
                2 * alt_nodes + (tree.code.take(alt_nodes) == alt_features)
            ) * n_rows + alt_rows
            alt_nodes = tree.children.take(
                2 * alt_nodes + decisions.take(flat_idx, mode="clip")
            )
            flat_idx = 2 * n_rows * nodes + row_indices
            goes_left = decisions.take(flat_idx, mode="clip")
            diverged = np.flatnonzero(
                goes_left != decisions.take(flat_idx + n_rows, mode="clip")
            )
            child_idx = 2 * nodes + goes_left
            # A path may diverge at several nodes. Only the first is valid, so it goes last and overwrites the rest.
            alt_nodes = np.concatenate(
                [tree.children.take(child_idx.take(diverged) ^ 1), alt_nodes]
            )
            alt_features = np.concatenate(
                [tree.code.take(nodes.take(diverged)), alt_features]
            )
            alt_rows = np.concatenate([diverged, alt_rows])
            nodes = tree.children.take(child_idx)
        flat_idx = alt_features * n_rows + alt_rows
        alt_votes = votes.take(flat_idx) + tree.votes.take(alt_nodes)
        votes += tree.votes.take(nodes)
        votes.put(flat_idx, alt_votes)
    return _churn_probability(votes)
