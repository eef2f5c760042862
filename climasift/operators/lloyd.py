"""Lloyd's algorithm from given initial centers, for a single model or several that share each pass."""

from __future__ import annotations

import logging
from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Literal, TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from climasift.functions import kernels
from climasift.operators.centers import Centers, max_centroid_shift
from climasift.operators.pointset import PointSet

log = logging.getLogger(__name__)

Key = TypeVar("Key", bound=Hashable)


class EmptyClusterError(ValueError):
    """Raised when a cluster has no assigned points and ``on_empty`` is ``"error"``."""


@dataclass(frozen=True)
class LloydSettings:
    """Stopping criteria and empty-cluster policy: raise an ``"error"`` or ``"keep"`` the center unchanged.

    ``momentum`` extrapolates the centers by that fraction of the previous update. This reaches the
    same tolerance in about half the passes, but the sequence of centers differs from standard Lloyd's.
    """

    max_iterations: int = 20
    tolerance: float = 0.001
    on_empty: Literal["error", "keep"] = "error"
    momentum: float = 0.0

    def __post_init__(self) -> None:
        if self.max_iterations < 1:
            raise ValueError("max_iterations must be at least 1")
        if not 0 <= self.momentum < 1:
            raise ValueError("momentum must be at least 0 and below 1")
        if self.on_empty not in ("error", "keep"):
            raise ValueError(
                f"on_empty must be 'error' or 'keep', not {self.on_empty!r}"
            )


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """Per-cluster aggregates for ``centers``: point count, sum of squared distances and vector sum."""

    centers: Centers
    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    @property
    def occupied(self) -> np.ndarray:
        """Boolean mask of the non-empty clusters."""
        return self.counts > 0

    @property
    def points(self) -> int:
        """The total number of points."""
        return int(self.counts.sum())

    @property
    def cost(self) -> float:
        """The sum of squared distances from all points to their assigned centers (inertia)."""
        return float(self.costs.sum())

    def means(self) -> Centers:
        """Return the cluster means as new centers. Empty clusters keep their current center."""
        means = self.sums / np.maximum(self.counts, 1)[:, None]
        return replace(
            self.centers,
            vectors=np.where(self.occupied[:, None], means, self.centers.vectors),
        )

    def summary(self) -> ClusterSummary:
        """Return the means and sizes of the non-empty clusters."""
        return ClusterSummary(
            self.means().only(self.occupied), self.counts[self.occupied]
        )


@dataclass(frozen=True, eq=False)
class ClusterSummary:
    """Cluster centers and the number of points assigned to each."""

    centers: Centers
    counts: np.ndarray

    def to_frame(
        self, spark: SparkSession, extra_columns: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Return ``cluster``, the features, ``count`` and any extra columns. See :meth:`Centers.to_frame`."""
        return self.centers.to_frame(
            spark, {"count bigint": self.counts, **(extra_columns or {})}
        )


@dataclass(frozen=True)
class Iteration:
    """One assignment and update step, with ``totals`` from before the update and ``centers`` from after it."""

    number: int
    totals: ClusterTotals
    centers: Centers
    max_shift: float
    converged: bool


def multi_model_cluster_totals(
    points: PointSet, models: Mapping[Key, Centers]
) -> dict[Key, ClusterTotals]:
    """Aggregate the points by nearest center for every model in a single pass."""
    if not models:
        return {}
    matrices = [centers.vectors for centers in models.values()]
    sizes = [len(matrix) for matrix in matrices]
    if any(
        not len(matrix) or matrix.shape[1] != len(points.layout.names)
        for matrix in matrices
    ):
        raise ValueError("Every model needs at least one center, as wide as the points")
    stacked = points.reduce(
        lambda block: np.vstack(
            [kernels.cluster_totals(block, matrix) for matrix in matrices]
        )
    )
    if stacked is None:
        stacked = np.zeros((sum(sizes), 2 + len(points.layout.names)))
    return {
        key: ClusterTotals(
            centers, totals[:, 0].astype(np.int64), totals[:, 1], totals[:, 2:]
        )
        for (key, centers), totals in zip(
            models.items(), np.split(stacked, np.cumsum(sizes)[:-1]), strict=True
        )
    }


def cluster_totals(points: PointSet, centers: Centers) -> ClusterTotals:
    """Aggregate the points by nearest center. Ties go to the lowest cluster ID."""
    return multi_model_cluster_totals(points, {0: centers})[0]


def multi_model_lloyd(
    points: PointSet,
    initial_centers: Mapping[Key, Centers],
    settings: LloydSettings,
    completed_iterations: int = 0,
) -> Iterator[dict[Key, Iteration]]:
    """Train several models together, yielding one iteration per unconverged model after each pass.

    A model stops after the first iteration in which no center shifts by more than the tolerance.
    Set ``completed_iterations`` when resuming an interrupted run.
    """
    active: dict[Key, Centers] = dict(initial_centers)
    current: dict[Key, Iteration] = {}
    for iteration_num in range(completed_iterations + 1, settings.max_iterations + 1):
        if not active:
            return
        previous, totals = current, multi_model_cluster_totals(points, active)
        current = {
            key: _update_centers(
                iteration_num, totals[key], previous.get(key), settings
            )
            for key in active
        }
        yield current
        active = {
            key: _next_start(current[key], previous.get(key), settings)
            for key in current
            if not current[key].converged
        }


def kmeans_lloyd(
    points: PointSet,
    initial_centers: Centers,
    settings: LloydSettings,
    completed_iterations: int = 0,
) -> Iterator[Iteration]:
    """Lazily yield the iterations of a single model."""
    return (
        iterations[0]
        for iterations in multi_model_lloyd(
            points, {0: initial_centers}, settings, completed_iterations
        )
    )


def train(
    points: PointSet, initial_centers: Centers, settings: LloydSettings
) -> Iteration:
    """Run :func:`kmeans_lloyd` to completion and return the last iteration."""
    *_, last_iteration = kmeans_lloyd(points, initial_centers, settings)
    return last_iteration


def kmeans_final_summary(points: PointSet, centers: Centers) -> ClusterSummary:
    """Run one more iteration after training so that the reported means and counts use the same assignments."""
    return cluster_totals(points, centers).summary()


def _next_start(
    current: Iteration, previous: Iteration | None, settings: LloydSettings
) -> Centers:
    """Return the next centers, adding momentum only if aligned with the update (O'Donoghue and Candes, 2015)."""
    if previous is None or not settings.momentum:
        return current.centers
    vectors = current.centers.vectors
    velocity = vectors - previous.centers.vectors
    update = vectors - current.totals.centers.vectors
    if np.vdot(velocity, update) <= 0:
        return current.centers
    return replace(current.centers, vectors=vectors + settings.momentum * velocity)


def _has_overshot(totals: ClusterTotals, previous: Iteration) -> bool:
    """Return whether a momentum step increased the cost or emptied a cluster."""
    used_momentum = totals.centers is not previous.centers
    return used_momentum and (
        totals.cost > previous.totals.cost
        or (previous.totals.occupied & ~totals.occupied).any()
    )


def _update_centers(
    iteration_num: int,
    totals: ClusterTotals,
    previous: Iteration | None,
    settings: LloydSettings,
) -> Iteration:
    if previous is not None and _has_overshot(totals, previous):
        return replace(previous, number=iteration_num)
    if settings.on_empty == "error" and not totals.occupied.all():
        empty_clusters = list(totals.centers.only(~totals.occupied).clusters)
        raise EmptyClusterError(
            f"Clusters {empty_clusters} have no points in iteration {iteration_num}"
        )
    new_centers = totals.means()
    shift = max_centroid_shift(totals.centers, new_centers)
    log.info(
        "k=%d, iteration %d: largest move %.6g, cost %.6g",
        len(new_centers),
        iteration_num,
        shift,
        totals.cost,
    )
    return Iteration(
        iteration_num, totals, new_centers, shift, shift <= settings.tolerance
    )
