"""Queries that fit k-means models from seeded, well-separated initial centers and select k."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from climasift.frames import select
from climasift.functions.kernels import squared_distances
from climasift.operators import kmeans, lloyd, mllib
from climasift.operators.assignment import assign_nearest
from climasift.operators.centers import Centers
from climasift.operators.columns import union_by_name
from climasift.plans import flows, report
from climasift.presets import FEATURES
from climasift.queries import inputs
from climasift.sources.model_files import read_centers_json, write_centers_json
from climasift.sources.tables import table_path
from climasift.storage import create_scratch_folder

NUM_REGIMES = 8


def trainer_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validated, complete feature points from a glob pattern, as the training jobs do."""
    points, _ = report.load_features(
        spark, table_path(data_dir, "feature_points*"), FEATURES, "point_id"
    )
    return points


def cluster_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best of ten clusterings of the feature points and write its report tables as CSV."""
    return report.run_report_job(
        spark,
        table_path(data_dir, "feature_points"),
        create_scratch_folder(spark, "report"),
        key="point_id",
    )


def quick_centers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight centers on a 10% sample of the feature points, save them as JSON and return them."""
    input_pattern = table_path(data_dir, "feature_points")
    output_dir = create_scratch_folder(spark, "quick-centers")
    fit = report.run_quick_centers_job(spark, input_pattern, output_dir, key="point_id")
    return fit.centers.to_frame(
        spark,
        {
            "sample_points bigint": fit.sample_points,
            "total_points bigint": fit.total_points,
        },
    )


def clip_to_report_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw archive with the clipping pipeline and return the best of ten clusterings."""
    best_model_df = flows.clip_to_report(
        inputs.archive(spark, data_dir), create_scratch_folder(spark, "clip-report")
    )
    return select(
        best_model_df,
        ["cluster", *FEATURES, "count", "best_k", "silhouette", "total_points"],
    )


def impute_to_clusters_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw archive with the mean imputation pipeline and fit eight clusters on weather features only."""
    totals = flows.impute_to_clusters(
        inputs.archive(spark, data_dir),
        create_scratch_folder(spark, "day-kinds"),
        NUM_REGIMES,
    )
    return totals.centers.to_frame(
        spark, {"count bigint": totals.counts, "total_points bigint": totals.points}
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight centers on all feature points and return them with each cluster's size and cost."""
    with inputs.point_set(spark, data_dir) as points:
        totals = lloyd.cluster_totals(points, kmeans.kmeans_fit(points, NUM_REGIMES))
    extra_columns = {
        "count bigint": totals.counts,
        "cost double": totals.costs,
        "total_points bigint": totals.points,
    }
    return totals.centers.to_frame(spark, extra_columns)


def sampled_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight centers on a 10% sample of the feature points."""
    centers, sample_size = kmeans.kmeans_fit_sampled(
        inputs.points(spark, data_dir), FEATURES, "point_id", NUM_REGIMES
    )
    return centers.to_frame(spark, {"sample_points bigint": sample_size})


def kmeans_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model, then assign each point to its nearest cluster."""
    path = f"{create_scratch_folder(spark, 'model')}/centers_k{NUM_REGIMES}.json"
    with inputs.point_set(spark, data_dir) as points:
        write_centers_json(spark, kmeans.kmeans_fit(points, NUM_REGIMES), path)
    reloaded_centers = Centers.from_frame(
        read_centers_json(spark, path, FEATURES), FEATURES
    )
    return assign_nearest(inputs.points(spark, data_dir), reloaded_centers).drop(
        "squared_distance"
    )


def _run_k_sweep(spark: SparkSession, data_dir: str) -> kmeans.SweepResult:
    with inputs.point_set(spark, data_dir) as points:
        return kmeans.sweep_k(points)


def kmeans_sweep_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model for each k and return all centers and scores, so k can be selected by other criteria."""
    return report.save_sweep_models(
        spark, _run_k_sweep(spark, data_dir), create_scratch_folder(spark, "sweep")
    )


def sweep_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score for each k, as plotted in the model selection chart."""
    return report.build_score_table(spark, _run_k_sweep(spark, data_dir))


def sample_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a full fit and a 10% sample fit on all points, with nearest-center distances between the two."""
    with inputs.point_set(spark, data_dir) as points:
        sample_model, _ = kmeans.kmeans_fit_sampled(
            points.rows, FEATURES, "point_id", NUM_REGIMES
        )
        totals_by_fit = lloyd.multi_model_cluster_totals(
            points,
            {"full": kmeans.kmeans_fit(points, NUM_REGIMES), "sample": sample_model},
        )
    pairwise_distances = np.sqrt(
        squared_distances(sample_model.vectors.T, totals_by_fit["full"].centers.vectors)
    )
    nearest_distances = {
        "full": pairwise_distances.min(axis=1),
        "sample": pairwise_distances.min(axis=0),
    }

    def build_fit_summary(name: str, totals: lloyd.ClusterTotals) -> DataFrame:
        extra_columns = {
            "count bigint": totals.counts,
            "cost double": totals.costs,
            "gap double": nearest_distances[name],
            "total_points bigint": totals.points,
        }
        return totals.centers.to_frame(spark, extra_columns).selectExpr(
            f"'{name}' AS fit", "*"
        )

    return union_by_name(
        build_fit_summary(name, totals) for name, totals in totals_by_fit.items()
    )


def mllib_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard MLlib k-means model and return each point with its predicted cluster."""
    points = inputs.points(spark, data_dir)
    return mllib.kmeans_predict(mllib.fit_model(points, FEATURES, NUM_REGIMES), points)


def mllib_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard MLlib k-means model and return its cluster centers."""
    return mllib.cluster_centers(
        mllib.fit_model(inputs.points(spark, data_dir), FEATURES, NUM_REGIMES)
    ).to_frame(spark)
