"""Compute Shapley values (TreeSHAP) for a fitted random forest over Arrow batches of accounts.

Spark can score a forest but does not explain its predictions. The forest's size is bounded by its
hyperparameters, so it is sent to every task and the accounts are not shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from keepsight.modeling.fitting import get_design
from keepsight.modeling.trees import node_tables

Quadrature = tuple[np.ndarray, np.ndarray]
Totals = np.ndarray | dict[int, np.ndarray]

# Lookup tables are built once per tree and block of accounts, for subtrees with at most `_TABULATED_SPLITS` splits.
_BLOCK_ACCOUNTS = 60_000
_TABULATED_SPLITS = 7
_MIN_ACCOUNTS_PER_ENTRY = 4


def _load_indexed_trees(
    spark: SparkSession, model: PipelineModel, inputs: Sequence[str]
) -> list[pd.DataFrame]:
    """Return the `node_tables` with an `input` column holding the index in `inputs` of each node's split feature."""
    input_indexes = np.array([inputs.index(name) for name in get_design(model).spans()])
    return [
        nodes.assign(input=input_indexes[nodes["code"]])
        for nodes in node_tables(spark, model)
    ]


def _leaf_shapley(
    cover_ratios: np.ndarray, off_path_masks: np.ndarray, quadrature: Quadrature
) -> np.ndarray:
    """Compute the Shapley values (inputs by cases) for reaching one leaf, given bitmasks of off-path inputs.

    A known input either follows the leaf's path or does not. An unknown input follows it with
    probability equal to its cover ratio, the fraction of training weight that did. The sum over all
    subsets of inputs is the integral of a polynomial, which quadrature evaluates exactly.
    """
    points, weights = quadrature
    on_path = 1 - ((off_path_masks >> np.arange(len(cover_ratios))[:, None]) & 1)
    deltas = on_path - cover_ratios[:, None]
    factors = cover_ratios[:, None] + deltas * points[:, None, None]
    weighted_path_probs = factors.prod(axis=1, keepdims=True) * weights[:, None, None]
    return deltas * (weighted_path_probs / factors).sum(axis=0)


def _add_tree_shapley(
    totals: np.ndarray, tree: pd.DataFrame, codes: np.ndarray, quadrature: Quadrature
) -> None:
    """Add one tree's Shapley values to `totals` in place. `totals` and `codes` have one column per account."""
    nodes = list(tree.itertuples())
    splits: dict[int, list[tuple]] = {}
    for node in reversed(nodes):
        splits[node.id] = (
            [node, *splits[node.left], *splits[node.right]] if node.left >= 0 else []
        )

    def add_subtree(
        acc: Totals,
        node: tuple,
        cover_ratios: dict,
        off_path_masks: np.ndarray,
        split_fn: Callable,
    ) -> None:
        subtree_splits = splits[node.id]
        case_count = len(off_path_masks)
        entry_count = 2 ** (len(cover_ratios) + len(subtree_splits))
        is_small = (
            len(subtree_splits) <= _TABULATED_SPLITS
            and entry_count * _MIN_ACCOUNTS_PER_ENTRY <= case_count
        )
        if subtree_splits and is_small and acc is totals:
            add_subtree_by_lookup(
                node, cover_ratios, off_path_masks, np.arange(entry_count)
            )
        elif subtree_splits:
            goes_left = split_fn(node)
            for child, is_off_path in (
                (nodes[node.left], ~goes_left),
                (nodes[node.right], goes_left),
            ):
                child_ratios = cover_ratios | {
                    node.input: cover_ratios.get(node.input, 1.0)
                    * child.weight
                    / node.weight
                }
                bit = 1 << list(child_ratios).index(node.input)
                add_subtree(
                    acc,
                    child,
                    child_ratios,
                    off_path_masks | is_off_path * bit,
                    split_fn,
                )
        elif cover_ratios and node.churn_share:
            # Cases differ only in which inputs are off the path, so each bitmask needs evaluating only once.
            use_lookup = entry_count < case_count
            masks = np.arange(entry_count) if use_lookup else off_path_masks
            values = (
                _leaf_shapley(np.array(list(cover_ratios.values())), masks, quadrature)
                * node.churn_share
            )
            for index, row in zip(cover_ratios, values, strict=True):
                acc[index] += row.take(off_path_masks) if use_lookup else row

    def add_subtree_by_lookup(
        node: tuple, cover_ratios: dict, off_path_masks: np.ndarray, keys: np.ndarray
    ) -> None:
        """Precompute a subtree's values for all off-path bitmasks and split outcomes, then look up each account."""
        bits = {
            split.id: 1 << offset
            for offset, split in enumerate(splits[node.id], start=len(cover_ratios))
        }
        lookup = defaultdict(float)
        add_subtree(
            lookup,
            node,
            cover_ratios,
            keys % 2 ** len(cover_ratios),
            lambda split: keys & bits[split.id] > 0,
        )
        key_type = np.min_scalar_type(keys[-1]).type
        account_keys = off_path_masks | sum(
            account_goes_left(split) * key_type(bits[split.id])
            for split in splits[node.id]
        )
        for index, row in lookup.items():
            totals[index] += row.take(account_keys)

    def account_goes_left(node: tuple) -> np.ndarray:
        return (
            codes[node.code] <= node.threshold
            if node.level < 0
            else codes[node.code] != node.level
        )

    add_subtree(
        totals, nodes[0], {}, np.zeros(codes.shape[1], dtype=np.intp), account_goes_left
    )


def _coalesce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Concatenate consecutive batches into blocks of at least `_BLOCK_ACCOUNTS` rows. The last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ACCOUNTS:
            yield pd.concat(buffer, ignore_index=True)
            buffer = []
    if buffer:
        yield pd.concat(buffer, ignore_index=True)


def shapley_values(
    model: PipelineModel, accounts: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Replace each account's `codes` with `contributions` (one Shapley value per input), `base_score` and `score`.

    These are the exact path-dependent values of Lundberg, Erion and Lee (2018), with all one-hot
    columns of a categorical feature treated as one input.
    """
    trees = _load_indexed_trees(accounts.sparkSession, model, inputs)
    base_score = float(np.mean([tree["churn_share"].iloc[0] for tree in trees]))
    points, weights = np.polynomial.legendre.leggauss(
        max(1, (model.stages[-1].getMaxDepth() + 1) // 2)
    )
    quadrature = ((points + 1) / 2, weights / 2)

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _coalesce_batches(batches):
            codes = np.stack(batch.pop("codes"), axis=1)
            totals = np.zeros((len(inputs), len(batch)))
            for tree in trees:
                _add_tree_shapley(totals, tree, codes, quadrature)
            totals /= len(trees)
            scores = np.clip(base_score + totals.sum(axis=0), 0, 1)
            yield batch.assign(
                contributions=list(totals.T), base_score=base_score, score=scores
            )

    passthrough_ddl = accounts.drop("codes").schema.toDDL()
    return accounts.mapInPandas(
        explain_batches,
        f"{passthrough_ddl}, contributions array<double>, base_score double, score double",
    )
