"""Silhouette scores (Rousseeuw, 1987) without computing all pairwise distances.

For each point, ``a`` is the mean distance to the other points in its cluster and ``b`` is the minimum
mean distance to another cluster. The score is ``(b - a) / max(a, b)``, or 0 for a singleton cluster
or when ``a = b``.

For squared Euclidean distance the score is exact in linear time: the mean squared distance from ``x``
to a cluster equals its squared distance to the cluster mean plus the cluster variance.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from climasift.frames import aggregate, select
from climasift.functions import kernels, sql
from climasift.functions.sql import literal, quote
from climasift.operators.assignment import assign_nearest
from climasift.operators.lloyd import ClusterTotals, Key
from climasift.operators.pointset import Batches, Features, PointLayout, PointSet
from climasift.operators.sampling import SEED, uniform_hash_expr
from climasift.operators.statistics import moment_exprs
from climasift.storage import materialize

CLUSTERS_PER_PASS = 10_000
SAMPLES_PER_CLUSTER = 512


def mean_silhouettes(
    points: PointSet, models: Mapping[Key, ClusterTotals]
) -> dict[Key, float | None]:
    """Compute the exact mean squared-Euclidean silhouette of every model in a single pass.

    Models with fewer than two non-empty clusters map to ``None``.
    """
    eligible = {
        key: totals for key, totals in models.items() if totals.occupied.sum() > 1
    }
    model_stats = [
        (
            t.centers.vectors,
            t.means().vectors,
            _cluster_variances(t),
            t.counts.astype(float),
        )
        for t in eligible.values()
    ]

    def sum_scores(block: np.ndarray) -> np.ndarray:
        sums = []
        for centers, means, variances, sizes in model_stats:
            mean_distances = (
                kernels.squared_distances(block, means) + variances[:, None]
            )
            sums.append(
                kernels.silhouette_sum(
                    mean_distances, kernels.nearest(block, centers)[0], sizes
                )
            )
        return np.array(sums)

    sums = points.reduce(sum_scores) if eligible else []
    scores = {
        key: float(total / eligible[key].points)
        for key, total in zip(eligible, sums, strict=True)
    }
    return {key: scores.get(key) for key in models}


def _cluster_variances(totals: ClusterTotals) -> np.ndarray:
    """Return each cluster's mean squared distance to its mean.

    Empty clusters get infinity so that they are never selected as the nearest neighbor.
    """
    mean_costs = totals.costs / np.maximum(totals.counts, 1)
    variances = np.maximum(
        mean_costs - totals.means().shifts_from(totals.centers) ** 2, 0
    )
    return np.where(totals.occupied, variances, np.inf)


def silhouette_by_point(
    df: DataFrame,
    features: Features,
    label: str = "cluster",
    keep: Sequence[str] = (),
    clusters_per_pass: int = CLUSTERS_PER_PASS,
) -> DataFrame:
    """Compute the exact squared-Euclidean silhouette of each labeled point.

    Returns the ``keep`` columns, the label, ``neighbor_cluster`` and ``silhouette``. The neighbor is
    the cluster that determines ``b``, with ties broken by lowest label. The neighbor and score are
    null if there are fewer than two clusters.

    Works for any grouping and does not require centers. Cluster means are sent to the tasks in
    batches of ``clusters_per_pass``, so there is no limit on the number of clusters.
    """
    layout = PointLayout.of(features)
    labeled_df = df.where(f"{layout.is_point} AND {quote(label)} IS NOT NULL")
    moments_df = _compute_cluster_moments(labeled_df, layout, label)
    initial_state = {
        "_own": "0D",
        "_size": "0D",
        "_other": literal(np.inf),
        "_neighbor": quote(label),
    }
    state_df = select(
        labeled_df, [*keep, label], {"_vector": layout.vector, **initial_state}
    )
    page = moments_df.orderBy("label").limit(clusters_per_pass + 1).collect()
    while len(page) > clusters_per_pass:
        state_df = materialize(
            state_df.mapInArrow(
                _make_distance_updater(page[:-1], label), state_df.schema
            ),
            "silhouette",
        )
        remaining_df = moments_df.where(f"label >= {literal(page[-1].label)}")
        page = remaining_df.orderBy("label").limit(clusters_per_pass + 1).collect()
    state_df = state_df.mapInArrow(_make_distance_updater(page, label), state_df.schema)

    a = "(_own * _size / (_size - 1))"
    has_neighbor = f"_neighbor != {quote(label)}"
    score = sql.case(
        [("_size = 1", "0D"), (f"{a} = _other", "0D")],
        f"(_other - {a}) / greatest({a}, _other)",
    )
    output_exprs = {
        "neighbor_cluster": f"IF({has_neighbor}, _neighbor, NULL)",
        "silhouette": f"IF({has_neighbor}, {score}, NULL)",
    }
    return select(state_df, [*keep, label], output_exprs)


def _compute_cluster_moments(
    labeled_df: DataFrame, layout: PointLayout, label: str
) -> DataFrame:
    exploded_df = labeled_df.selectExpr(
        f"{quote(label)} AS label", f"posexplode({layout.vector}) AS (dimension, value)"
    )
    agg_exprs = {
        "size": "max(count)",
        "mean": "sort_array(collect_list(struct(dimension, mean))).mean",
        "variance": "sum(std * std)",
    }
    return aggregate(
        aggregate(exploded_df, ["label", "dimension"], moment_exprs("value")),
        ["label"],
        agg_exprs,
    )


def _make_distance_updater(
    cluster_moments: Sequence[Row], label: str
) -> Callable[[Batches], Batches]:
    """Build a function that updates each row's intra-cluster and nearest-cluster distances for the given clusters."""
    clusters = [
        (row.label, row.size, np.array([row.mean]), row.variance)
        for row in cluster_moments
    ]

    def update_distances(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            block = kernels.to_block(batch["_vector"]).astype(float)
            labels = batch[label].to_numpy(zero_copy_only=False)
            state = {
                name: np.array(batch[name])
                for name in ("_own", "_size", "_other", "_neighbor")
            }
            for cluster, size, mean, variance in clusters:
                distance = kernels.squared_distances(block, mean)[0] + variance
                is_member = labels == cluster
                is_closer = ~is_member & (distance < state["_other"])
                np.copyto(state["_own"], distance, where=is_member)
                np.copyto(state["_size"], size, where=is_member)
                np.copyto(state["_other"], distance, where=is_closer)
                np.copyto(state["_neighbor"], cluster, where=is_closer)
            yield pa.record_batch(
                [state.get(name, batch[name]) for name in batch.schema.names],
                schema=batch.schema,
            )

    return update_distances


def estimate_euclidean_silhouette(
    points: PointSet,
    totals: ClusterTotals,
    key: str,
    sample_size: int = SAMPLES_PER_CLUSTER,
    seed: int = SEED,
) -> float | None:
    """Estimate the mean Euclidean silhouette, which has no exact linear-time formula.

    Every point is scored. Its mean distance to a cluster is estimated from a deterministic sample of
    about ``sample_size`` points, selected by hashing the unique ``key``; smaller clusters are used in
    full. The estimate is then corrected by the sampling error in the cluster's mean radius, whose
    exact value is known. This makes it robust to whether extreme outliers are sampled, and bounds
    the relative standard error of each mean by ``1 / sqrt(sample_size)``.
    """
    if totals.occupied.sum() < 2:
        return None
    centers = totals.centers.only(totals.occupied)
    summary = totals.summary()
    vectors = centers.vectors
    means = summary.centers.vectors
    sizes = summary.counts.astype(float)

    def sum_radii(block: np.ndarray) -> np.ndarray:
        membership, _ = kernels.nearest(block, vectors)
        return membership @ np.linalg.norm(block - means.T @ membership, axis=0)

    samples = _sample_clusters(
        points, centers, sample_size / sizes, uniform_hash_expr(key, seed)
    )
    sampled_radii = [
        np.linalg.norm(sample - mean, axis=1).mean()
        for sample, mean in zip(samples, means, strict=True)
    ]
    corrections = points.reduce(sum_radii) / sizes - sampled_radii
    variances = _cluster_variances(totals)[totals.occupied]

    def sum_scores(block: np.ndarray) -> np.ndarray:
        membership, _ = kernels.nearest(block, vectors)
        # The mean distance is bounded below by the distance to the cluster mean and above by the
        # RMS distance, which prunes most candidate neighbor clusters.
        sq_distances = kernels.squared_distances(block, means)
        upper_bound = np.where(
            membership > 0, np.inf, sq_distances + variances[:, None]
        ).min(axis=0)
        mean_distances = np.full(membership.shape, np.inf)
        for i, mask in enumerate((membership > 0) | (sq_distances <= upper_bound)):
            mean_distances[i, mask] = (
                kernels.mean_distance_to(block[:, mask], samples[i]) + corrections[i]
            )
        return np.array(
            kernels.silhouette_sum(np.maximum(mean_distances, 0), membership, sizes)
        )

    return float(points.reduce(sum_scores) / totals.points)


def _sample_clusters(
    points: PointSet, centers: Centers, fractions: np.ndarray, hash_expr: str
) -> list[np.ndarray]:
    """Return, for each cluster, the points whose ``hash_expr`` is below the cluster's sampling fraction."""
    cluster_fractions = zip(centers.clusters, fractions, strict=True)
    threshold = sql.case(
        (f"_label = {cluster}", literal(fraction))
        for cluster, fraction in cluster_fractions
    )
    labeled_df = assign_nearest(
        points.rows.where(f"{hash_expr} < {literal(fractions.max())}"),
        centers,
        "_label",
        layout=points.layout,
    )
    sampled = (
        labeled_df.where(f"{hash_expr} < {threshold}")
        .selectExpr("_label", points.layout.vector)
        .collect()
    )
    return [
        np.array(sorted(vector for label, vector in sampled if label == cluster))
        for cluster in centers.clusters
    ]
