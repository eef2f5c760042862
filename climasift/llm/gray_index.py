"""Connects 64-bit codes within a Hamming distance using a hierarchical Gray-order index (Tang et al., 2015).

Codes that are adjacent in Gray order share most of their leading bits. Each index node covers a contiguous
range of codes and stores their common bits, so a search can prune the whole range as soon as the bit
differences accumulated from the root exceed the maximum distance.

The upper levels are DataFrames, traversed with joins down to pairs of bounded-size *segments*. The lower
levels are built and traversed within tasks. Two codes within the maximum distance differ by at most half that
distance in one of their 32-bit halves. One index is built with each half leading, and it prunes on that half
at half the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from climasift.frames import aggregate, aggregate_row, with_columns
from climasift.llm.tables import materialize

_SEGMENTS_SCHEMA = (
    "half int, part int, place long, all_ones long, any_ones long, codes array<long>"
)
_HALF_BITS = 32
_UPPER_FANOUT = 16
_LOWER_FANOUT = 4
_MAX_FRONTIER_SIZE = 2**15


def find_hamming_edges(
    codes: DataFrame, max_distance: int, segment_size: int = 2**14
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``codes`` has one column of distinct longs. Each task returns a spanning forest of the pairs it finds,
    so a dense cluster of codes produces no more edges than a sparse one.
    """
    segments = materialize(_build_segments(codes, segment_size), "segments")
    bounds = aggregate_row(
        segments, {name: f"coalesce(max({name}), 0) + 1" for name in ("part", "place")}
    )
    segments = with_columns(segments, {"node": f"part * {bounds.place}L + place"})
    pairs = _find_candidate_segment_pairs(
        segments, bounds.part * bounds.place, max_distance
    )
    pairs = pairs.repartition(codes.sparkSession.sparkContext.defaultParallelism)
    for side in ("one", "other"):
        pairs = pairs.join(
            segments.selectExpr("half", f"node AS {side}", f"codes AS {side}_codes"),
            ["half", side],
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, *pair in zip(
                batch["half"], batch["one_codes"], batch["other_codes"], strict=True
            ):
                edges = _spanning_edges(
                    *(side.values.to_numpy().view(np.uint64) for side in pair),
                    max_distance,
                )
                src, dst = (
                    edges << _HALF_BITS | edges >> _HALF_BITS if half.as_py() else edges
                ).view(np.int64)
                yield pa.record_batch({"one": src, "other": dst})

    return pairs.mapInArrow(generate_edges, "one long, other long")


def _build_segments(codes: DataFrame, size: int) -> DataFrame:
    """Sort the codes in Gray order, once with each half leading, and split them into segments of at most ``size``."""
    swap_halves_expr = (
        f"shiftleft(code, {_HALF_BITS}) | shiftrightunsigned(code, {_HALF_BITS})"
    )
    rotations = codes.toDF("code").selectExpr(
        f"posexplode(array(code, {swap_halves_expr})) AS (half, code)"
    )
    ranked = with_columns(rotations, {"rank": "code"})
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = with_columns(
            ranked, {"rank": f"rank ^ shiftrightunsigned(rank, {shift})"}
        )

    def to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_index, batch in enumerate(_split_into_segments(batches, size)):
            values = batch["code"].to_numpy()
            segment = {
                "half": batch["half"][:1],
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "place": [segment_index],
                "all_ones": [np.bitwise_and.reduce(values)],
                "any_ones": [np.bitwise_or.reduce(values)],
                "codes": [values],
            }
            yield pa.record_batch(segment)

    # Ranks sort as signed longs. This is harmless: Gray order is cyclic, so it just starts at the midpoint.
    return (
        ranked.repartitionByRange("half", "rank")
        .sortWithinPartitions("half", "rank")
        .mapInArrow(to_segments, _SEGMENTS_SCHEMA)
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    remainder: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        halves = batch["half"].to_numpy()
        start = 0
        while (
            end := min(start + size, np.searchsorted(halves, halves[start], "right"))
        ) < len(batch):
            yield batch[start:end]
            start = end
        remainder = [batch[start:]]
    yield from remainder


def _find_candidate_segment_pairs(
    segments: DataFrame, node_count: int, max_distance: int
) -> DataFrame:
    """Traverse the upper index levels, pruning node pairs whose common bits rule out a match."""
    spans = [1]
    while spans[-1] * _UPPER_FANOUT < node_count:
        spans.append(spans[-1] * _UPPER_FANOUT)
    diff_bits_expr = "((one_all & ~other_any) | (other_all & ~one_any))"
    candidate_predicate = (
        f"one_child <= other_child AND bit_count({diff_bits_expr}) <= {max_distance}"
        f" AND bit_count(shiftrightunsigned({diff_bits_expr}, {_HALF_BITS})) <= {max_distance // 2}"
    )
    pairs = segments.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS half", "0L AS one", "0L AS other"
    )
    for span in reversed(spans):
        nodes = aggregate(
            with_columns(segments, {"node": f"node DIV {span}"}),
            ["half", "node"],
            {"all_ones": "bit_and(all_ones)", "any_ones": "bit_or(any_ones)"},
        ).selectExpr(
            "half", f"node DIV {_UPPER_FANOUT}", "node", "all_ones", "any_ones"
        )
        for side in ("one", "other"):
            pairs = pairs.join(
                nodes.toDF("half", side, f"{side}_child", f"{side}_all", f"{side}_any"),
                ["half", side],
            )
        pairs = pairs.where(candidate_predicate).selectExpr(
            "half", "one_child AS one", "other_child AS other"
        )
    return pairs


def build_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each level's bit patterns and masks, from root to leaves. Masks exclude bits covered by an ancestor."""
    all_ones, any_ones, levels = codes, codes, []
    while len(all_ones) > 1:
        patterns = all_ones
        common_bits = ~(all_ones ^ any_ones)
        group_starts = np.arange(0, len(patterns), _LOWER_FANOUT)
        all_ones = np.bitwise_and.reduceat(all_ones, group_starts)
        any_ones = np.bitwise_or.reduceat(any_ones, group_starts)
        levels.append(
            (
                patterns,
                common_bits
                & np.repeat(all_ones ^ any_ones, _LOWER_FANOUT)[: len(patterns)],
            )
        )
    return [(all_ones, ~(all_ones ^ any_ones)), *reversed(levels)]


def search(
    levels: list[tuple[np.ndarray, np.ndarray]], codes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions, in ``codes`` and in the index, of pairs within ``max_distance``.

    Only pairs whose leading halves differ by at most ``max_distance // 2`` bits are included.
    """
    stack = [
        (
            0,
            np.arange(len(codes)),
            np.zeros(len(codes), np.int64),
            np.zeros(len(codes), np.uint64),
        )
    ]
    while stack:
        depth, queries, nodes, diff_bits = stack.pop()
        patterns, masks = levels[depth]
        diff_bits = diff_bits | (codes[queries] ^ patterns[nodes]) & masks[nodes]
        candidates = np.bitwise_count(diff_bits) <= max_distance
        candidates = np.flatnonzero(
            candidates
            & (np.bitwise_count(diff_bits >> _HALF_BITS) <= max_distance // 2)
        )
        if depth + 1 == len(levels):
            yield queries[candidates], nodes[candidates]
            continue
        for start in range(0, len(candidates), _MAX_FRONTIER_SIZE):
            parents = candidates[start : start + _MAX_FRONTIER_SIZE]
            children = (
                nodes[parents, None] * _LOWER_FANOUT + np.arange(_LOWER_FANOUT)
            ).ravel()
            in_bounds = children < len(levels[depth + 1][0])
            parents = np.repeat(parents, _LOWER_FANOUT)[in_bounds]
            stack.append(
                (depth + 1, queries[parents], children[in_bounds], diff_bits[parents])
            )


def _spanning_edges(
    left_codes: np.ndarray, right_codes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find on the matches between two segments and connect each code to the smallest in its component."""
    unique_codes, node_ids = np.unique(
        np.concatenate([left_codes, right_codes]), return_inverse=True
    )
    roots = np.arange(len(unique_codes))
    for left_indices, right_indices in search(
        build_levels(right_codes), left_codes, max_distance
    ):
        edges = roots[
            node_ids[np.stack([left_indices, right_indices + len(left_codes)])]
        ]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            edges = roots[edges]
    non_roots = np.flatnonzero(roots != np.arange(len(unique_codes)))
    return np.stack([unique_codes[non_roots], unique_codes[roots[non_roots]]])
