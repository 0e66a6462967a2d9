"""Longest common subsequence (LCS) of two arrays of hashes, in linear memory.

Lines rarely repeat within a page, so matching pairs are sparse and Hunt-Szymanski runs in O(n log n). When many lines
repeat, as in a long table, Hirschberg's algorithm splits the arrays on an optimal path until the matches are sparse.
The split point is computed bit-parallel. See Hunt and Szymanski, "A Fast Algorithm for Computing Longest Common
Subsequences" (1977); Hirschberg, "A Linear Space Algorithm for Computing Maximal Common Subsequences" (1975); and
Crochemore et al., "A Fast and Practical Bit-Vector Algorithm for the Longest Common Subsequence Problem" (2001).
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Use Hunt-Szymanski when there are at most this many matching pairs per item.
_PAIRS_PER_ITEM = 8
# Number of DP table columns processed at once, which caps the bit masks at 8 MB.
_STRIP_ITEMS = 8192


def lcs_mask_column(left: Column, right: Column) -> Column:
    """Return a boolean mask of the items of `left` that belong to an LCS with `right`, which may be null."""

    @arrow_udf("array<boolean>")
    def align(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [
                compute_lcs_mask(left_row, right_row or [])
                for left_row, right_row in pairs
            ],
            pa.list_(pa.bool_()),
        )

    return align(left, right)


def compute_lcs_mask(left: list[int], right: list[int]) -> list[bool]:
    """Return the LCS mask of `left`.

    Items that occur on only one side are filtered out first, which leaves little to compare for pages of the same site.
    """
    common_items = set(left) & set(right)
    mask = [False] * len(left)
    common_indices = [i for i, item in enumerate(left) if item in common_items]
    if common_indices:
        for match_index in _lcs_indices(
            [left[i] for i in common_indices],
            [item for item in right if item in common_items],
        ):
            mask[common_indices[match_index]] = True
    return mask


def _lcs_indices(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS indices in `left`: the common prefix and suffix, plus an optimal alignment of the remainder."""
    start = _common_prefix_length(left, right)
    end = len(left) - _common_prefix_length(left[start:][::-1], right[start:][::-1])
    affix_indices = [*range(start), *range(end, len(left))]
    left, right = left[start:end], right[start : len(right) - len(left) + end]
    right_counts = Counter(right)
    is_sparse = sum(right_counts[item] for item in left) <= _PAIRS_PER_ITEM * (
        len(left) + len(right)
    )
    return affix_indices + [
        start + i
        for i in (_align_hunt_szymanski if is_sparse else _align_hirschberg)(
            left, right
        )
    ]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (
        i
        for i, (left_item, right_item) in enumerate(zip(left, right))
        if left_item != right_item
    )
    return next(mismatches, min(len(left), len(right)))


def _align_hunt_szymanski(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS indices in `left`, tracking for each length the subsequence that ends earliest in `right`."""
    right_indices_desc = defaultdict(list)
    for right_index in reversed(range(len(right))):
        right_indices_desc[right[right_index]].append(right_index)
    thresholds, links = [-1], [None]
    for left_index, item in enumerate(left):
        for right_index in right_indices_desc.get(item, ()):
            length = bisect_left(thresholds, right_index)
            if length == len(thresholds) or right_index < thresholds[length]:
                thresholds[length : length + 1], links[length : length + 1] = [
                    right_index
                ], [(left_index, links[length - 1])]
    matched_indices, link = [], links[-1]
    while link:
        left_index, link = link
        matched_indices.append(left_index)
    return matched_indices


def _align_hirschberg(left: list[int], right: list[int]) -> list[int]:
    mid = len(left) // 2
    split = int(
        np.argmax(
            _lcs_prefix_lengths(left[:mid], right)
            + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    return _lcs_indices(left[:mid], right[:split]) + [
        mid + i for i in _lcs_indices(left[mid:], right[split:])
    ]


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`.

    `row_bits` encodes a DP table row, with a bit set wherever the length does not increase. One addition advances it
    to the next row.
    """
    increments, carries = [False], [0] * len(left)
    for strip_start in range(0, len(right), _STRIP_ITEMS):
        strip, masks = right[strip_start : strip_start + _STRIP_ITEMS], defaultdict(int)
        for bit, item in enumerate(strip):
            masks[item] |= 1 << bit
        row_bits = all_ones = (1 << len(strip)) - 1
        for row, item in enumerate(left):
            match_bits = row_bits & masks.get(item, 0)
            total = row_bits + match_bits + carries[row]
            carries[row], row_bits = (
                total >> len(strip),
                (total | (row_bits ^ match_bits)) & all_ones,
            )
        increments += [digit == "0" for digit in reversed(f"{row_bits:0{len(strip)}b}")]
    return np.cumsum(increments)
