"""K-means training jobs for Parquet features: a sweep over k with a report, and a quick fit on a sample."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from climasift.frames import create_local_dataframe, existing_columns, select
from climasift.operators import columns, kmeans, sampling
from climasift.operators.assignment import assign_nearest
from climasift.operators.centers import Centers
from climasift.operators.cleaning import drop_incomplete
from climasift.operators.lloyd import LloydSettings
from climasift.operators.pointset import PointSet
from climasift.operators.sampling import SEED
from climasift.presets import COORDINATES, FEATURES
from climasift.sources.model_files import write_centers_json
from climasift.sources.sinks import write_csv, write_report_csv
from climasift.sources.tables import scan_parquet

log = logging.getLogger(__name__)

# Sampling fraction and maximum number of points for the scatter plot.
MAP_SAMPLE_FRACTION = 0.02
MAP_SAMPLE_LIMIT = 300_000

# Quick-fit defaults: number of clusters, sampling fraction and iteration limit.
QUICK_K = 8
QUICK_FRACTION = 0.1
QUICK_SETTINGS = replace(kmeans.FIT_SETTINGS, max_iterations=20)

_ROW_KEY = "stored_row_key"


def load_features(
    spark: SparkSession, path_pattern: str, features: Sequence[str], key: str | None
) -> tuple[DataFrame, str]:
    """Read the matching Parquet files and return the rows with complete features and their unique key column name.

    Column names are sanitized first, and a missing feature column raises an error. Without a ``key``
    column, a surrogate key is derived from the file and row position.
    """
    df, name_mapping = columns.sanitize_names(
        scan_parquet(spark, path_pattern, None if key else _ROW_KEY)
    )
    log.info(
        "Renamed columns: %s",
        {old: new for old, new in name_mapping.items() if old != new},
    )
    key = key or _ROW_KEY
    return drop_incomplete(columns.require_features(df, features, [key]), features), key


def coordinate_sample(
    df: DataFrame,
    centers: Centers,
    key: str,
    fraction: float = MAP_SAMPLE_FRACTION,
    limit: int = MAP_SAMPLE_LIMIT,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``key``, coordinates and cluster for a capped sample of the points. Only the sample is labeled."""
    sample_df = sampling.capped_sample(
        drop_incomplete(df, centers.features), fraction, limit, key, seed
    )
    return select(
        assign_nearest(sample_df, centers),
        [key, *existing_columns(df, COORDINATES), "cluster"],
    )


def write_coordinate_sample(sample_df: DataFrame, key: str, output_dir: str) -> None:
    """Overwrite ``<output_dir>/lonlat_sample`` with the data for a scatter plot of the clusters."""
    write_csv(sample_df.drop(key), f"{output_dir}/lonlat_sample")


def build_score_table(spark: SparkSession, sweep: kmeans.SweepResult) -> DataFrame:
    """Return ``k`` and ``silhouette`` for each candidate k. The score is null if that k failed."""
    return create_local_dataframe(
        spark, sweep.scores.items(), "k int, silhouette double"
    )


def save_sweep_models(
    spark: SparkSession, sweep: kmeans.SweepResult, output_dir: str
) -> DataFrame:
    """Write ``<output_dir>/centers_k<k>.json`` for each model and return all centers with their scores."""
    if not sweep.models:
        raise ValueError(f"Every k in {list(sweep.ks)} failed")
    center_dfs = []
    for k, model in sweep.models.items():
        write_centers_json(
            spark, model.totals.centers, f"{output_dir}/centers_k{k}.json"
        )
        metric_columns = {
            "count bigint": model.totals.counts,
            "silhouette double": model.silhouette,
            "is_best boolean": k == sweep.best_k,
            "total_points bigint": model.totals.points,
        }
        center_dfs.append(
            model.totals.centers.to_frame(spark, metric_columns).selectExpr(
                f"{k} AS k", "*"
            )
        )
    return columns.union_by_name(center_dfs)


def write_cluster_report(
    df: DataFrame,
    key: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    k_values: Sequence[int] = kmeans.SWEEP_KS,
    seed: int = SEED,
    settings: LloydSettings = kmeans.FIT_SETTINGS,
) -> DataFrame:
    """Select the best k by silhouette score and write five CSV reports. Raise ``ValueError`` if no k has a score.

    The reports are ``silhouette_per_k``, ``cluster_counts``, ``cluster_centers``,
    ``cluster_feature_means`` and ``lonlat_sample``; ``centers_k<k>.json`` is the model for
    scoring. Returns one row per center of the best model, with its ``count``, ``mean_<feature>``,
    ``best_k``, ``silhouette`` and ``total_points``.
    """
    spark = df.sparkSession
    with PointSet(df, features) as points:
        sweep = kmeans.sweep_k(points, k_values, seed, settings)
    write_report_csv(build_score_table(spark, sweep), f"{output_dir}/silhouette_per_k")
    if sweep.best_k is None:
        raise ValueError(f"No k in {list(k_values)} gave a model with a silhouette")
    best_model = sweep.models[sweep.best_k]
    totals = best_model.totals
    log.info(
        "Best k=%d with silhouette %.4f on %d points",
        sweep.best_k,
        best_model.silhouette,
        totals.points,
    )

    feature_means = {
        f"mean_{name}": np.where(totals.occupied, totals.means().vectors[:, i], None)
        for i, name in enumerate(features)
    }
    best_centers_df = totals.centers.to_frame(
        spark,
        {
            "count bigint": totals.counts,
            **{f"`{name}` double": values for name, values in feature_means.items()},
            "best_k int": sweep.best_k,
            "silhouette double": best_model.silhouette,
            "total_points bigint": totals.points,
        },
    )
    columns_by_report = {
        "cluster_counts": ["count"],
        "cluster_centers": features,
        "cluster_feature_means": feature_means,
    }
    for report_name, report_columns in columns_by_report.items():
        write_report_csv(
            select(best_centers_df, ["cluster", *report_columns]),
            f"{output_dir}/{report_name}",
        )
    write_centers_json(
        spark, totals.centers, f"{output_dir}/centers_k{sweep.best_k}.json"
    )
    write_coordinate_sample(
        coordinate_sample(df, totals.centers, key, seed=seed), key, output_dir
    )
    return best_centers_df


def run_report_job(
    spark: SparkSession,
    path_pattern: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    k_values: Sequence[int] = kmeans.SWEEP_KS,
    key: str | None = None,
    seed: int = SEED,
    settings: LloydSettings = kmeans.FIT_SETTINGS,
) -> DataFrame:
    """Run :func:`write_cluster_report` on the Parquet files that match ``path_pattern``."""
    points_df, key = load_features(spark, path_pattern, features, key)
    return write_cluster_report(
        points_df, key, output_dir, features, k_values, seed, settings
    )


@dataclass(frozen=True)
class QuickFitResult:
    """Centers fitted on a sample of ``sample_points`` out of ``total_points`` points."""

    centers: Centers
    sample_points: int
    total_points: int


def run_quick_centers_job(
    spark: SparkSession,
    path_pattern: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    k: int = QUICK_K,
    fraction: float = QUICK_FRACTION,
    key: str | None = None,
    seed: int = SEED,
) -> QuickFitResult:
    """Fit centers on a sample of rows from Parquet files and write ``<output_dir>/centers_k<k>.json``."""
    points_df, key = load_features(spark, path_pattern, features, key)
    centers, sample_size = kmeans.kmeans_fit_sampled(
        points_df, features, key, k, fraction, seed, QUICK_SETTINGS
    )
    write_centers_json(spark, centers, f"{output_dir}/centers_k{k}.json")
    result = QuickFitResult(centers, sample_size, points_df.count())
    log.info(
        "Fitted %d centers on %d of %d points",
        len(centers),
        result.sample_points,
        result.total_points,
    )
    return result
