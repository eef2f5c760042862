"""K-means initialization strategies: the first k points, a random sample of the first n, or k-means||."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np

from climasift.frames import aggregate, select
from climasift.functions import kernels, sql
from climasift.functions.sql import literal, quote
from climasift.operators.centers import Centers
from climasift.operators.lloyd import cluster_totals
from climasift.operators.pointset import PointSet
from climasift.operators.sampling import SEED

# Candidates sampled per pass for each requested center, and the minimum sample size per pass.
_OVERSAMPLING = 4
_MIN_DRAW = 32
# One uniform sampling pass, then two weighted by squared distance.
_DRAW_PASSES = 3
# Rows fetched per pass for each distinct point requested.
_LOOK_AHEAD = 16
# Settings for clustering the candidates on the driver, which takes milliseconds.
_LOCAL_RESTARTS = 8
_LOCAL_TRIALS = 4
_LOCAL_ITERATIONS = 30


def init_first_k(points: PointSet, k: int, order_by: Sequence[str]) -> Centers:
    """Return the first ``k`` points in the given order. Raise ``ValueError`` if there are fewer."""
    vectors = take_first_vectors(points, k, order_by)
    _require_points(len(vectors), k)
    return Centers.numbered(points.layout.names, vectors)


def init_first_distinct_k(points: PointSet, k: int, order_by: Sequence[str]) -> Centers:
    """Return the first ``k`` distinct points in the given order. Raise ``ValueError`` if there are fewer.

    Each pass runs a top-k over the points not yet selected, which avoids a shuffle. One pass is usually enough.
    """
    selected: dict[tuple[float, ...], None] = {}
    while len(selected) < k:
        is_selected = sql.any_of(
            f"{points.layout.vector} = {sql.array(map(literal, vector))}"
            for vector in selected
        )
        candidates_df = (
            points.rows.where(f"NOT {is_selected}")
            .orderBy(*map(quote, order_by))
            .limit(_LOOK_AHEAD * k)
        )
        if not (rows := candidates_df.selectExpr(points.layout.vector).collect()):
            break
        selected |= dict.fromkeys(tuple(row[0]) for row in rows)
    _require_points(len(selected), k)
    return Centers.numbered(points.layout.names, list(selected)[:k])


def take_first_vectors(
    points: PointSet, count: int, order_by: Sequence[str]
) -> list[list[float]]:
    """Return up to the first ``count`` vectors in the given order, using a top-k instead of a full sort."""
    top_df = points.rows.orderBy(*map(quote, order_by)).limit(count)
    return [row[0] for row in top_df.selectExpr(points.layout.vector).collect()]


def init_random_k(
    points: PointSet, k: int, pool_size: int, order_by: Sequence[str], seed: int = SEED
) -> tuple[Centers, list[int]]:
    """Return ``k`` of the first ``pool_size`` points, sampled uniformly without replacement, and their 1-based ranks.

    All but the last of the ``order_by`` columns must partition the points into chunks of bounded size,
    such as file splits. Per-chunk row counts identify the chunks containing the sampled ranks, and only
    those are sorted.
    """
    *chunk_columns, sort_column = order_by
    chunk_counts = (
        aggregate(points.rows, chunk_columns, {"_points": "count(*)"})
        .orderBy(*map(quote, chunk_columns))
        .limit(pool_size)
        .collect()
    )
    cumulative_counts = list(accumulate(row["_points"] for row in chunk_counts))
    available = min(cumulative_counts[-1], pool_size) if cumulative_counts else 0
    _require_points(available, k)
    ranks = random.Random(seed).sample(range(1, available + 1), k)

    locations = []
    for rank in ranks:
        index = bisect_left(cumulative_counts, rank)
        in_chunk = sql.all_of(
            f"{quote(name)} <=> {literal(chunk_counts[index][name])}"
            for name in chunk_columns
        )
        locations.append(
            (in_chunk, rank - cumulative_counts[index] + chunk_counts[index]["_points"])
        )
    ranked_df = select(
        points.rows.where(sql.any_of(in_chunk for in_chunk, _ in locations)),
        chunk_columns,
        {
            "_vector": points.layout.vector,
            "_place": f"row_number() OVER (PARTITION BY {sql.names(chunk_columns)} ORDER BY {quote(sort_column)})",
        },
    )
    cluster_expr = sql.case(
        (f"{in_chunk} AND _place = {row_num}", str(i))
        for i, (in_chunk, row_num) in enumerate(locations)
    )
    sampled_rows = (
        ranked_df.selectExpr(f"{cluster_expr} AS cluster", "_vector")
        .where("cluster IS NOT NULL")
        .collect()
    )
    return (
        Centers.from_rows(
            points.layout.names,
            [(cluster_id, *vector) for cluster_id, vector in sampled_rows],
        ),
        ranks,
    )


def _require_points(available: int, k: int) -> None:
    if available < k:
        raise ValueError(f"Cannot start {k} clusters from {available} points")


@dataclass(frozen=True, eq=False)
class CandidateCenters:
    """A small set of weighted points that represents the full dataset during initialization."""

    features: tuple[str, ...]
    vectors: np.ndarray
    weights: np.ndarray

    def start(self, k: int, seed: int = SEED) -> Centers:
        """Return ``k`` centers from the best of several k-means++ runs, or all candidates if there are at most ``k``."""
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        if len(self.vectors) <= k:
            return Centers.numbered(self.features, self.vectors)
        rng = np.random.default_rng([seed, k])
        runs = (self._settle(self._spread(k, rng)) for _ in range(_LOCAL_RESTARTS))
        _, best_centers = min(runs, key=lambda run: run[0])
        # Several runs may find the same centers in different orders, with costs that differ
        # only by rounding. Sort so that cluster IDs do not depend on which run is selected.
        return Centers.numbered(
            self.features,
            best_centers[np.lexsort(best_centers.astype(np.float32).T[::-1])],
        )

    def _spread(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Run greedy k-means++: at each step, sample a few candidates by cost and keep the one minimizing total cost."""
        selected_indices = []
        sampling_weights = self.weights
        min_distances = np.inf
        for _ in range(k):
            trial_indices = rng.choice(
                len(sampling_weights),
                _LOCAL_TRIALS,
                p=sampling_weights / sampling_weights.sum(),
            )
            trial_distances = np.minimum(
                min_distances,
                kernels.squared_distances(self.vectors.T, self.vectors[trial_indices]),
            )
            best_trial = (trial_distances @ self.weights).argmin()
            selected_indices.append(trial_indices[best_trial])
            sampling_weights = self.weights * trial_distances[best_trial]
            min_distances = trial_distances[best_trial]
        return self.vectors[selected_indices]

    def _settle(self, centers: np.ndarray) -> tuple[float, np.ndarray]:
        cost = np.inf
        for _ in range(_LOCAL_ITERATIONS):
            membership, distances = kernels.nearest(self.vectors.T, centers)
            if distances @ self.weights >= cost:
                break
            cost = distances @ self.weights
            weighted_membership = membership * self.weights
            sizes = weighted_membership.sum(axis=1, keepdims=True)
            centers = np.where(
                sizes > 0,
                weighted_membership @ self.vectors / np.maximum(sizes, 1),
                centers,
            )
        return cost, centers


def sample_candidate_centers(
    points: PointSet, max_k: int, seed: int = SEED
) -> CandidateCenters:
    """Oversample candidate centers in a few passes (based on Bahmani et al., "Scalable K-Means++", 2012).

    The candidates can be reused for every k up to ``max_k``. Sampling depends only on the points' values,
    so it is unaffected by repartitioning. If there are few distinct points, all of them are selected.
    """
    size = max(_OVERSAMPLING * max_k, _MIN_DRAW)
    candidates = np.empty((0, len(points.layout.names)))
    for pass_num in range(_DRAW_PASSES):
        new_candidates = _sample_candidate_round(
            points, candidates, size, seed * _DRAW_PASSES + pass_num
        )
        candidates = np.vstack([candidates, new_candidates])
        if len(new_candidates) < size:
            break
    summary = cluster_totals(
        points, Centers.numbered(points.layout.names, candidates)
    ).summary()
    return CandidateCenters(
        points.layout.names, summary.centers.vectors, summary.counts.astype(float)
    )


def _sample_candidate_round(
    points: PointSet, candidates: np.ndarray, size: int, seed: int
) -> np.ndarray:
    def sample_block(block: np.ndarray) -> np.ndarray:
        weights = (
            kernels.nearest(block, candidates)[1]
            if len(candidates)
            else np.ones(block.shape[1])
        )
        return kernels.weighted_sample(block, weights, size, seed)

    sample = points.reduce(sample_block, partial(kernels.lowest_tickets, size=size))
    if sample is None:
        raise ValueError("There are no points to cluster")
    return sample[:, 1:]
