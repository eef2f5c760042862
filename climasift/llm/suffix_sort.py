"""Build suffix arrays for one task's texts by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from climasift.llm.arrays import (
    run_start_mask,
    find_equal_runs,
    slice_by_size,
    expand_ranges,
)
from climasift.llm.units import window_starts

# Number of batches in which buckets are refined. Each batch benefits from the pointers finalized by earlier ones.
_TURNS = 16
_COMPARED_BYTES = 2**22


def suffix_array(symbols: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    """Return all positions sorted by suffix, breaking ties by position. Each suffix stops at the end of its text.

    Text ``t`` is ``symbols[row_offsets[t]:row_offsets[t + 1]]``, and symbols are non-negative integers.
    Suffixes are first bucketed by their leading q symbols, and each has a pointer to its bucket. A bucket is
    sorted by the pointers at offset q, remaining ties by those at offset 2q, and so on. Pointers are updated
    after every step, so later steps reuse the order already established and terminate early.
    """
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    gram = 63 // bits
    # Pad each text with q zero sentinels, which sort before all symbols and terminate every comparison.
    padded_positions = np.arange(len(symbols)) + gram * np.repeat(
        np.arange(len(row_offsets) - 1), np.diff(row_offsets)
    )
    size = len(symbols) + gram * (len(row_offsets) - 1)
    padded = np.zeros(size + gram, np.int64)
    padded[padded_positions] = symbols.astype(np.int64) + 1
    grams = np.zeros(size, np.int64)
    for offset in range(gram):
        grams = grams << bits | padded[offset : offset + size]

    suffixes = padded_positions[np.argsort(grams[padded_positions])]
    starts, sizes = find_equal_runs(grams[suffixes])
    pointers = np.arange(-size, 0)
    pointers[suffixes] = np.repeat(starts, sizes)
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    for batch in slice_by_size(sizes, int(sizes.sum()) // _TURNS + 1):
        _refine_buckets(
            suffixes, pointers, expand_ranges(starts[batch], sizes[batch]), gram
        )

    positions = np.empty(size, np.int64)
    positions[padded_positions] = np.arange(len(symbols))
    return positions[suffixes]


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, gram: int
) -> None:
    """Refine all buckets at the given suffix array ``indices`` in place, until each holds a single suffix."""
    offset = gram
    while len(indices):
        members = suffixes[indices]
        keys = pointers[members] * (2 * len(pointers)) + pointers[members + offset]
        order = np.argsort(keys, kind="stable")
        starts, sizes = find_equal_runs(keys[order])
        suffixes[indices] = members = members[order]
        pointers[members] = np.repeat(indices[starts], sizes)
        indices = indices[np.repeat(sizes > 1, sizes)]
        offset += gram


def group_equal_windows(
    symbols: np.ndarray, row_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of all ``length``-symbol windows in suffix order, and group ids shared by identical windows."""
    suffixes = suffix_array(symbols, row_offsets)
    starts = suffixes[window_starts(row_offsets, length)[suffixes]]
    is_new_group = np.ones(len(starts), bool)
    step = _COMPARED_BYTES // (length * symbols.itemsize) + 1
    for offset in range(1, len(starts), step):
        windows = sliding_window_view(symbols, length)[
            starts[offset - 1 : offset + step]
        ]
        is_new_group[offset : offset + step] = run_start_mask(
            windows.view(f"S{length * symbols.itemsize}").ravel()
        )[1:]
    return starts, np.cumsum(is_new_group) - 1
