"""K-means training queries. Initial centers are fixed, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import create_local_dataframe, with_columns
from climasift.operators import kmeans, lloyd, seeding
from climasift.operators.pointset import PointSet
from climasift.plans import flows, holdout, training
from climasift.plans.training import DEFAULT_K, LENIENT_SETTINGS, STRICT_SETTINGS
from climasift.presets import FEATURES
from climasift.queries import inputs
from climasift.sources.points import parse_points
from climasift.sources.tables import load_table
from climasift.storage import create_scratch_folder

_LINES_PER_CHUNK = 1_000_000


def zfilter_to_lloyd_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive into six weather regimes and return their mean z-scores and reading counts."""
    result = flows.zfilter_to_lloyd(
        inputs.archive(spark, data_dir), create_scratch_folder(spark, "regimes")
    )
    return result.summary.to_frame(spark)


def first_starting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default initial centers: the first six points."""
    with inputs.point_set(spark, data_dir) as points:
        return seeding.init_first_k(points, DEFAULT_K, ["point_id"]).to_frame(spark)


def random_initial_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample eight initial centers from the first points in the text files and return them with their ranks."""
    lines = with_columns(
        load_table(spark, data_dir, "point_lines"),
        {"chunk": f"line_no DIV {_LINES_PER_CHUNK}"},
    )
    with PointSet(parse_points(lines, FEATURES), FEATURES) as points:
        centers, ranks = seeding.init_random_k(
            points,
            training.PRODUCTION_K,
            training.PRODUCTION_INIT_POOL_SIZE,
            ["file_path", "chunk", "line_no"],
        )
    return centers.to_frame(spark, {"start_rank bigint": ranks})


def _run_default_lloyd(points: PointSet) -> list[lloyd.Iteration]:
    return list(
        lloyd.kmeans_lloyd(
            points,
            seeding.init_first_k(points, DEFAULT_K, ["point_id"]),
            STRICT_SETTINGS,
        )
    )


def lloyd_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default run's convergence history: maximum center shift and cost per iteration."""
    with inputs.point_set(spark, data_dir) as points:
        return training.build_history_table(spark, _run_default_lloyd(points))


def lloyd_last_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers from the last iteration of the default run."""
    with inputs.point_set(spark, data_dir) as points:
        return _run_default_lloyd(points)[-1].centers.to_frame(spark)


def lloyd_final_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final cluster means and counts of the default run."""
    result = training.cluster_lloyd(
        inputs.points(spark, data_dir),
        ["point_id"],
        create_scratch_folder(spark, "training"),
    )
    return result.summary.to_frame(spark)


def lloyd_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the default run after two iterations, resume it from saved state and return the final summary."""
    points = inputs.points(spark, data_dir)
    output_dir = create_scratch_folder(spark, "training")
    training.cluster_lloyd(
        points, ["point_id"], output_dir, resumable=True, halt_after=2
    )
    result = training.cluster_lloyd(points, ["point_id"], output_dir, resumable=True)
    return result.summary.to_frame(spark, {"rounds int": result.iterations})


def lloyd_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the stale model on the current points, save it and return each center with its drift."""
    stale_centers = inputs.saved_model(spark, data_dir, inputs.STALE_MODEL)
    new_name = f"{inputs.STALE_MODEL}_refreshed"
    last_iteration = training.retrain_model(
        inputs.points(spark, data_dir),
        stale_centers,
        new_name,
        create_scratch_folder(spark, "models"),
    )
    extra_columns = {
        "count bigint": last_iteration.totals.counts,
        "drift double": last_iteration.centers.shifts_from(stale_centers),
        "rounds int": last_iteration.number,
    }
    return last_iteration.centers.to_frame(spark, extra_columns)


def lloyd_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six clusters to the 64-dimensional embeddings and return one row per cluster and dimension."""
    with PointSet(
        load_table(spark, data_dir, "embeddings"), inputs.EMBEDDING
    ) as points:
        last_iteration = lloyd.train(
            points,
            seeding.init_first_k(points, DEFAULT_K, ["vec_id"]),
            LENIENT_SETTINGS,
        )
        summary = lloyd.kmeans_final_summary(points, last_iteration.centers)
    rows = [
        (cluster, dimension, value, count)
        for (cluster, *mean), count in zip(
            summary.centers.rows(), summary.counts.tolist(), strict=True
        )
        for dimension, value in enumerate(mean)
    ]
    return create_local_dataframe(
        spark, rows, "cluster int, dimension int, mean_value double, count bigint"
    )


def lloyd_sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return iteration count, cost and silhouette for ten values of k, each initialized from the first k points."""
    with inputs.point_set(spark, data_dir) as points:
        sweep = kmeans.sweep_k_from_first_points(
            points, ["point_id"], kmeans.SWEEP_KS, LENIENT_SETTINGS
        )
    metrics_by_k = {
        k: (model.iterations, model.totals.cost, model.silhouette)
        for k, model in sweep.models.items()
    }
    rows = [
        (k, *metrics_by_k.get(k, (None, None, None)), k == sweep.best_k)
        for k in sweep.ks
    ]
    return create_local_dataframe(
        spark,
        rows,
        "k int, rounds int, cost double, silhouette double, is_best boolean",
    )


def regime_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train regimes on readings before 2022 and evaluate the fit on the training and holdout periods."""
    return holdout.run_holdout_job(
        inputs.archive(spark, data_dir), create_scratch_folder(spark, "holdout")
    )
