"""Queries that evaluate the stored models on the current feature points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import aggregate, create_local_dataframe, select
from climasift.functions.sql import literal
from climasift.operators import (
    assignment,
    kmeans,
    lloyd,
    quantiles,
    silhouette,
    summaries,
)
from climasift.operators.centers import max_centroid_shift
from climasift.operators.columns import union_by_name
from climasift.presets import FEATURES
from climasift.queries import inputs
from climasift.sources.tables import load_table

EXTREME_POINTS_TOP_N = 10


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's cluster in the current model and its squared distance to the centroid."""
    return select(
        inputs.labeled_points(spark, data_dir),
        ["point_id", "cluster", "squared_distance"],
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each cluster, sorted by cluster."""
    return summaries.cluster_sizes(inputs.labeled_points(spark, data_dir)).orderBy(
        "cluster"
    )


def cluster_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's feature means, sorted by cluster."""
    return summaries.cluster_feature_means(
        inputs.labeled_points(spark, data_dir), FEATURES
    ).orderBy("cluster")


def updated_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's centroids after one update step, with their point counts."""
    return summaries.update_centroids(inputs.labeled_points(spark, data_dir), FEATURES)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size, share, means and standard deviations for a size chart and a heatmap."""
    return summaries.cluster_profile(inputs.labeled_points(spark, data_dir), FEATURES)


def cluster_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th percentiles of each feature per cluster."""
    probabilities = {"q_low": 0.01, "q_mid": 0.5, "q_high": 0.99}
    quantiles_df = quantiles.approx_quantiles(
        inputs.labeled_points(spark, data_dir), FEATURES, probabilities, ["cluster"]
    )
    return quantiles_df.withColumnRenamed("value_count", "count")


def cluster_extreme_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's ten nearest and ten farthest points by distance to the centroid."""
    return summaries.extreme_points(
        inputs.labeled_points(spark, data_dir), "point_id", EXTREME_POINTS_TOP_N
    )


def model_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate cluster assignments between the stale and current models."""
    models = inputs.saved_models(spark, data_dir)
    old_labels_df = assignment.assign_nearest(
        inputs.points(spark, data_dir), models[inputs.STALE_MODEL], "old_cluster"
    )
    labeled_df = assignment.assign_nearest(
        old_labels_df, models[inputs.CURRENT_MODEL], "new_cluster"
    )
    return summaries.crosstab(labeled_df, "old_cluster", "new_cluster")


def _stored_model_totals(
    spark: SparkSession, data_dir: str
) -> dict[str, lloyd.ClusterTotals]:
    with inputs.point_set(spark, data_dir) as points:
        return lloyd.multi_model_cluster_totals(
            points, inputs.saved_models(spark, data_dir)
        )


def lloyd_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one Lloyd iteration for all stored models in one pass and return non-empty clusters' centroids and shifts."""

    def build_step_df(name: str, totals: lloyd.ClusterTotals) -> DataFrame:
        shifts = totals.means().shifts_from(totals.centers)
        extra_cols = {
            "count bigint": totals.counts,
            "shift double": shifts,
            "max_shift double": shifts.max(),
        }
        return (
            totals.means()
            .to_frame(spark, extra_cols)
            .selectExpr(f"{literal(name)} AS model_name", "*")
        )

    step_dfs = (
        build_step_df(name, totals)
        for name, totals in _stored_model_totals(spark, data_dir).items()
    )
    return union_by_name(step_dfs).where("count > 0")


def model_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's maximum centroid shift after one iteration."""
    totals_by_model = _stored_model_totals(spark, data_dir)
    rows = [
        (name, max_centroid_shift(totals.centers, totals.means()))
        for name, totals in totals_by_model.items()
    ]
    return create_local_dataframe(spark, rows, "model_name string, max_shift double")


def silhouette_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's exact silhouette score in two passes and flag the best. Ties go to the smaller k."""
    with inputs.point_set(spark, data_dir) as points:
        totals = lloyd.multi_model_cluster_totals(
            points, inputs.saved_models(spark, data_dir)
        )
        scores = silhouette.mean_silhouettes(points, totals)
    sorted_names = sorted(totals, key=lambda name: (len(totals[name].centers), name))
    best = kmeans.select_best_key({name: scores[name] for name in sorted_names})
    rows = [
        (name, len(t.centers), int(t.occupied.sum()), scores[name], name == best)
        for name, t in totals.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "model_name string, k int, occupied_clusters int, silhouette double, is_best boolean",
    )


def best_stored_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model with the highest silhouette score, or no rows if no model has a score."""
    return (
        silhouette_best_model(spark, data_dir)
        .where("is_best")
        .select("model_name", "k", "silhouette")
    )


def silhouette_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's exact silhouette score and neighboring cluster. Scores near 0 indicate boundary points."""
    labeled_df = inputs.labeled_points(spark, data_dir)
    return silhouette.silhouette_by_point(labeled_df, FEATURES, keep=["point_id"])


def mean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's exact mean silhouette score over all points."""
    return aggregate(
        silhouette_by_point(spark, data_dir),
        [],
        {"total_points": "count(*)", "silhouette": "avg(silhouette)"},
    )


def silhouette_given_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the embeddings' existing labels, per label and overall."""
    scored_df = silhouette.silhouette_by_point(
        load_table(spark, data_dir, "embeddings"), inputs.EMBEDDING, "label"
    )
    return summaries.silhouette_by_cluster(scored_df, "label")


def silhouette_euclidean_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current model's standard silhouette score using Euclidean (not squared) distance."""
    with inputs.point_set(spark, data_dir) as points:
        totals = lloyd.cluster_totals(points, inputs.saved_model(spark, data_dir))
        score = silhouette.estimate_euclidean_silhouette(points, totals, "point_id")
    row = (totals.points, int(totals.occupied.sum()), score)
    return create_local_dataframe(
        spark, [row], "total_points bigint, occupied_clusters int, silhouette double"
    )
