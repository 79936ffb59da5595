"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), for one task's partition of a corpus."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeweir.llm.arrays import run_start_mask, sizes_to_offsets, row_slices

# Seven bytes fit in a 64-bit key at nine bits each, with zero reserved as the end-of-data sentinel.
Q_GRAM_LENGTH = 7
SUFFIXES_AT_ONCE = 1 << 15


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of `data`, sorted by at least the first `depth` bytes.

    Suffixes are initially bucketed by their first q-gram. A suffix's bucket pointer is the start index of its bucket.
    A bucket whose suffixes share an `offset`-byte prefix is sorted by the pointers of the suffixes `offset` bytes
    ahead. Pointers are updated immediately, so later buckets in the same pass benefit from the refinement.
    """
    size = len(data)
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(Q_GRAM_LENGTH, np.int64)]
    )
    q_grams = np.zeros(size, np.int64)
    for i in range(Q_GRAM_LENGTH):
        q_grams = q_grams << 9 | symbols[i : i + size]
    suffixes = np.arange(size)
    pointers = np.full(size + 1, -1)
    unsorted = _refine_buckets(suffixes, pointers, np.arange(size), q_grams)

    offset = Q_GRAM_LENGTH
    while offset < depth and len(unsorted):
        bucket_sizes = np.diff(
            np.flatnonzero(run_start_mask(pointers[suffixes[unsorted]])),
            append=len(unsorted),
        )
        bucket_offsets = sizes_to_offsets(bucket_sizes)
        still_unsorted = []
        for buckets in row_slices(bucket_sizes, SUFFIXES_AT_ONCE):
            indices = unsorted[
                bucket_offsets[buckets.start] : bucket_offsets[buckets.stop]
            ]
            bucket_suffixes = suffixes[indices]
            keys = (
                pointers[bucket_suffixes] * (size + 1)
                + pointers[bucket_suffixes + offset]
            )
            still_unsorted.append(_refine_buckets(suffixes, pointers, indices, keys))
        unsorted = np.concatenate(still_unsorted)
        offset = 2 * offset
    return suffixes


def repeated_start_mask(
    data: np.ndarray, valid_start_mask: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the valid start positions whose `length`-byte substring also occurs at another valid start."""
    suffixes = sort_suffixes(data, length)
    starts = suffixes[valid_start_mask[suffixes]]
    windows = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    for batch_start in range(0, len(starts), SUFFIXES_AT_ONCE):
        positions = starts[batch_start : batch_start + SUFFIXES_AT_ONCE + 1]
        substrings = windows[positions]
        matches_next = (substrings[1:] == substrings[:-1]).all(axis=1)
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True
    return is_repeated


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort whole buckets by `keys` in place and split them where the key changes. Return the indices that are still tied."""
    order = np.argsort(keys)
    sorted_suffixes = suffixes[indices] = suffixes[indices][order]
    is_bucket_start = run_start_mask(keys[order])
    pointers[sorted_suffixes] = np.maximum.accumulate(indices * is_bucket_start)
    return indices[~(is_bucket_start & np.append(is_bucket_start[1:], True))]
