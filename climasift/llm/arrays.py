"""NumPy and Arrow idioms for working on many rows at once inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit numbers in which every bit affects all others (SplitMix64's finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive pieces of the given lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks the first value and those that differ from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sliding_extremum(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """At each position, ``np.minimum`` or ``np.maximum`` of the next ``width`` values, or of as many as are left."""
    values, reach = values.copy(), 1
    spare = np.empty_like(values)
    while reach < min(width, len(values)):
        step = min(reach, width - reach)
        extreme(values[:-step], values[step:], out=spare[:-step])
        spare[-step:] = values[-step:]
        values, spare, reach = spare, values, reach + step
    return values


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cuts a sequence into slices whose sizes add up to at most ``limit``. A larger item is a slice of its own."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cuts batches into parts with about ``limit`` bytes in a column, so that work arrays stay in the CPU's cache."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[rows]


def chunk_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`chunks`, for batches sorted by ``key``; rows with the same key stay together."""

    def cut(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        starts, _ = find_equal_runs(batch[key].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(batch[column]).to_numpy(), starts, dtype=np.int64
        )
        bounds = np.append(starts, len(batch))
        return [
            batch[bounds[groups.start] : bounds[groups.stop]]
            for groups in slice_by_size(sizes, limit)
        ]

    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        parts = cut(pa.concat_batches([*unfinished, batch]))
        yield from parts[:-1]
        unfinished = parts[-1:]
    yield from unfinished


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
