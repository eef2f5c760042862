"""K-means fitting with k-means|| initialization, and selection of k by silhouette score."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from climasift.operators.centers import Centers
from climasift.operators.lloyd import (
    ClusterTotals,
    Key,
    LloydSettings,
    multi_model_lloyd,
    multi_model_cluster_totals,
    train,
)
from climasift.operators.pointset import Features, PointSet
from climasift.operators.sampling import SEED, sample_rows
from climasift.operators.seeding import sample_candidate_centers, take_first_vectors
from climasift.operators.silhouette import mean_silhouettes

log = logging.getLogger(__name__)

# Default values of k evaluated in a sweep.
SWEEP_KS = (3, 4, 5, 6, 7, 8, 9, 10, 12, 15)
FIT_SETTINGS = LloydSettings(
    max_iterations=50, tolerance=1e-4, on_empty="keep", momentum=0.9
)

Result = TypeVar("Result")
_FIT_ERRORS = (ValueError, PySparkException)


def kmeans_fit(
    points: PointSet, k: int, seed: int = SEED, settings: LloydSettings = FIT_SETTINGS
) -> Centers:
    """Fit ``k`` centers, or fewer if there are fewer distinct points. Raise ``ValueError`` on empty input."""
    return train(
        points, sample_candidate_centers(points, k, seed).start(k, seed), settings
    ).centers


def kmeans_fit_sampled(
    df: DataFrame,
    features: Features,
    key: str,
    k: int,
    fraction: float = 0.1,
    seed: int = SEED,
    settings: LloydSettings = FIT_SETTINGS,
) -> tuple[Centers, int]:
    """Fit on a deterministic sample of the points and return the centers and the sample size."""
    with PointSet(sample_rows(df, fraction, key, seed), features) as sample:
        last_iteration = train(
            sample, sample_candidate_centers(sample, k, seed).start(k, seed), settings
        )
    return last_iteration.centers, last_iteration.totals.points


@dataclass(frozen=True)
class ScoredModel:
    """A trained model's cluster totals, iteration count and silhouette score (None if undefined)."""

    totals: ClusterTotals
    iterations: int
    silhouette: float | None


@dataclass(frozen=True)
class SweepResult:
    """The evaluated values of k and the successfully trained models."""

    ks: tuple[int, ...]
    models: dict[int, ScoredModel]

    @property
    def scores(self) -> dict[int, float | None]:
        """Silhouette scores in ascending order of k; None for failed or unscored models."""
        return {
            k: self.models[k].silhouette if k in self.models else None
            for k in sorted(self.ks)
        }

    @property
    def best_k(self) -> int | None:
        """The k with the highest silhouette score, or None if there are no scores. Ties go to the smallest k."""
        return select_best_key(self.scores)


def select_best_key(scores: Mapping[Key, float | None]) -> Key | None:
    """Return the key with the highest score, ignoring None and NaN. Ties go to the first key."""
    valid_scores = {
        key: score
        for key, score in scores.items()
        if score is not None and not math.isnan(score)
    }
    return max(valid_scores, key=valid_scores.__getitem__, default=None)


def sweep_k(
    points: PointSet,
    ks: Sequence[int] = SWEEP_KS,
    seed: int = SEED,
    settings: LloydSettings = FIT_SETTINGS,
) -> SweepResult:
    """Fit and score a model for each k, logging and skipping any that fail.

    All models share every pass over the points, from initialization to scoring, so the sweep needs
    only as many scans as its slowest model.
    """
    candidates = sample_candidate_centers(points, max(ks), seed)
    return _sweep(points, ks, lambda k: candidates.start(k, seed), settings)


def sweep_k_from_first_points(
    points: PointSet,
    order_by: Sequence[str],
    ks: Sequence[int],
    settings: LloydSettings,
) -> SweepResult:
    """Like :func:`sweep_k`, but initialize each model from the first k points instead of randomly."""
    first_vectors = take_first_vectors(points, max(ks), order_by)

    def init_centers(k: int) -> Centers:
        if not 0 < k <= len(first_vectors):
            raise ValueError(
                f"Cannot start {k} clusters from {len(first_vectors)} points"
            )
        return Centers.numbered(points.layout.names, first_vectors[:k])

    return _sweep(points, ks, init_centers, settings)


def _sweep(
    points: PointSet,
    ks: Sequence[int],
    init_fn: Callable[[int], Centers],
    settings: LloydSettings,
) -> SweepResult:
    initial_centers = _for_each_k(ks, init_fn)
    try:
        models = _train_and_score(points, initial_centers, settings)
    except _FIT_ERRORS as error:
        log.warning(
            "Training all models together failed, so each is trained alone: %s", error
        )
        models = _for_each_k(
            initial_centers,
            lambda k: _train_and_score(points, {k: initial_centers[k]}, settings)[k],
        )
    return SweepResult(tuple(ks), models)


def _for_each_k(ks: Iterable[int], fn: Callable[[int], Result]) -> dict[int, Result]:
    results = {}
    for k in ks:
        try:
            results[k] = fn(k)
        except _FIT_ERRORS as error:
            log.warning("k=%d failed and is skipped: %s", k, error)
    return results


def _train_and_score(
    points: PointSet, initial_centers: dict[int, Centers], settings: LloydSettings
) -> dict[int, ScoredModel]:
    last_iterations = {}
    for iterations in multi_model_lloyd(points, initial_centers, settings):
        last_iterations |= iterations
    totals = multi_model_cluster_totals(
        points, {k: iteration.centers for k, iteration in last_iterations.items()}
    )
    scores = mean_silhouettes(points, totals)
    for k, score in scores.items():
        if score is None:
            log.warning("k=%d cannot win: it occupies fewer than two clusters", k)
        else:
            log.info(
                "k=%d: silhouette %.6f after %d iterations",
                k,
                score,
                last_iterations[k].number,
            )
    return {
        k: ScoredModel(totals[k], last_iterations[k].number, scores[k])
        for k in last_iterations
    }
