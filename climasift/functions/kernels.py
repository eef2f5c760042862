"""NumPy kernels that process one block of points inside a Spark task.

A block is a ``(dimensions, points)`` matrix, so that every operation runs over contiguous
memory. Centers are a ``(clusters, dimensions)`` matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Tolerances relative to |x|^2 + |c|^2. Distances within _TIE_MARGIN of each other may be tied, and
# a distance below _PRECISION_THRESHOLD is unreliable due to catastrophic cancellation.
_TIE_MARGIN = 1e-12
_PRECISION_THRESHOLD = 1e-6


def to_block(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a block, preserving the dtype."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), -1).T)


def squared_distances(block: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute the ``(clusters, points)`` squared distances, summed term by term in dimension order."""
    total = np.zeros((len(centers), block.shape[1]))
    term = np.empty_like(total)
    for values, coordinates in zip(block, centers.T, strict=True):
        np.subtract(values, coordinates[:, None], out=term)
        total += np.square(term, out=term)
    return total


def nearest(block: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-hot ``(clusters, points)`` nearest-center assignments and their squared distances.

    A single matrix product ranks the centers. The few points sensitive to rounding error are
    recomputed term by term, so the result is exact and ties go to the first center.
    """
    center_norms = np.einsum("ij,ij->i", centers, centers)
    point_norms = np.einsum("ij,ij->j", block, block)
    magnitude = point_norms + center_norms.max()

    scores = (-2 * centers) @ block
    scores += center_norms[:, None]
    min_scores = scores.min(axis=0)
    membership = np.less_equal(scores, min_scores + _TIE_MARGIN * magnitude, out=scores)
    sq_distances = min_scores + point_norms

    is_reliable = (np.ones(len(centers)) @ membership == 1) & (
        sq_distances > _PRECISION_THRESHOLD * magnitude
    )
    recompute_idx = np.flatnonzero(~is_reliable)
    if recompute_idx.size:
        exact_sq_distances = squared_distances(block[:, recompute_idx], centers)
        membership[:, recompute_idx] = 0
        membership[exact_sq_distances.argmin(axis=0), recompute_idx] = 1
        sq_distances[recompute_idx] = exact_sq_distances.min(axis=0)
    return membership, sq_distances


def cluster_totals(block: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return one row per cluster: point count, sum of squared distances and coordinate sums."""
    membership, sq_distances = nearest(block, centers)
    return np.column_stack(
        [membership.sum(axis=1), membership @ sq_distances, membership @ block.T]
    )


def silhouette_scores(
    intra_dist: np.ndarray, inter_dist: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Compute silhouette scores from each point's mean intra-cluster and nearest-other-cluster distances.

    ``intra_dist`` is averaged over all ``size`` members of the cluster, including the point itself.
    """
    intra_dist = intra_dist * size / np.maximum(size - 1, 1)
    valid = (size > 1) & (intra_dist != inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        np.maximum(intra_dist, inter_dist),
        out=np.zeros_like(intra_dist),
        where=valid,
    )


def silhouette_sum(
    mean_distances: np.ndarray, membership: np.ndarray, sizes: np.ndarray
) -> float:
    """Sum a block's silhouette scores, given its ``(clusters, points)`` mean distances and membership."""
    is_member = membership > 0
    intra_dist = np.where(is_member, mean_distances, 0).sum(axis=0)
    inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=0)
    return float(silhouette_scores(intra_dist, inter_dist, sizes @ membership).sum())


def mean_distance_to(
    block: np.ndarray, targets: np.ndarray, chunk_size: int = 128
) -> np.ndarray:
    """Compute each point's mean Euclidean distance to the rows of ``targets``, in cache-sized chunks."""
    origin = np.median(targets, axis=0)
    block = block - origin[:, None]
    targets = targets - origin
    left = np.column_stack(
        [block.T, np.square(block).sum(axis=0), np.ones(block.shape[1])]
    )
    right = np.vstack(
        [-2 * targets.T, np.ones(len(targets)), np.square(targets).sum(axis=1)]
    )
    weights = np.full(len(targets), 1 / len(targets))
    means = np.empty(len(left))
    for start in range(0, len(left), chunk_size):
        sq_distances = left[start : start + chunk_size] @ right
        means[start : start + chunk_size] = (
            np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances) @ weights
        )
    return means


def hash_to_uniform(block: np.ndarray, seed: int) -> np.ndarray:
    """Hash each point's coordinates and the seed to a deterministic uniform value in (0, 1) using SplitMix64.

    Coordinates are rounded to about nine significant digits, so upstream rounding error does not affect sampling.
    """
    state = np.full(
        block.shape[1], np.random.SeedSequence(seed).generate_state(1, np.uint64)[0]
    )
    for values in block:
        leading_bits = (
            (values + 0.0).view(np.uint64) + np.uint64(1 << 21)
        ) >> np.uint64(22)
        state += leading_bits + np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return ((state >> np.uint64(12)) + 0.5) / 2.0**52


def weighted_sample(
    block: np.ndarray, weights: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """Sample up to ``size`` distinct points by weight, returning ``[sampling key, *coordinates]`` rows.

    Selects the smallest keys (Efraimidis and Spirakis, 2006), so :func:`lowest_tickets` can merge
    per-block samples into a sample of their union. Zero-weight points are never sampled.
    """
    candidates = block[:, weights > 0]
    sampling_keys = -np.log(hash_to_uniform(candidates, seed)) / weights[weights > 0]
    sorted_keys, point_idx = np.unique(sampling_keys, return_index=True)
    return np.column_stack([sorted_keys[:size], candidates[:, point_idx[:size]].T])


def lowest_tickets(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """Merge two :func:`weighted_sample` results, keeping up to ``size`` distinct points with the smallest keys."""
    rows = np.vstack([first, second])
    rows = rows[rows[:, 0].argsort()]
    _, unique_idx = np.unique(rows[:, 1:] + 0.0, axis=0, return_index=True)
    return rows[np.sort(unique_idx)[:size]]
