"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache

import numpy as np

_ITEM_CACHE_SIZE = 256


def find_lcs_indices(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[int]:
    """Return the indices in `source` of one longest common subsequence with `target`."""
    codes = {item: code for code, item in enumerate(set(source).intersection(target))}
    source_indices = [index for index, item in enumerate(source) if item in codes]
    left, right = (
        np.array([codes[item] for item in items if item in codes], int)
        for items in (source, target)
    )
    return [source_indices[index] for index in _align(left, right, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    if np.array_equal(left, right) or (len(left) == 1 and left[0] in right):
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and len(right):
        middle = len(left) // 2
        split_index = np.argmax(
            _compute_lcs_lengths(left[:middle], right)
            + _compute_lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
        )
        yield from _align(left[:middle], right[:split_index], offset)
        yield from _align(left[middle:], right[split_index:], offset + middle)


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the LCS length between `left` and each prefix of `right`.

    Each dynamic programming row is a bit vector, with a bit set wherever the length doesn't increase (Hyyrö, 2004).
    """
    indices_by_item = defaultdict(list)
    for index, item in enumerate(right.tolist()):
        indices_by_item[item].append(index)

    @lru_cache(_ITEM_CACHE_SIZE)
    def get_match_mask(item: int) -> int:
        if len(indices_by_item[item]) == 1:
            return 1 << indices_by_item[item][0]
        return int.from_bytes(
            np.packbits(right == item, bitorder="little").tobytes(), "little"
        )

    row = full_mask = (1 << len(right)) - 1
    for item in filter(indices_by_item.__contains__, left.tolist()):
        matched = row & get_match_mask(item)
        row = ((row + matched) | (row ^ matched)) & full_mask
    packed = np.frombuffer(row.to_bytes(len(right) // 8 + 1, "little"), np.uint8)
    return np.append(
        0, np.cumsum(np.unpackbits(packed, count=len(right), bitorder="little") == 0)
    )
