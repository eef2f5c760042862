"""Reproducible k-means training: Lloyd's algorithm from selected initial centers, with optional checkpointing.

The output directory contains ``centers.txt``, the centers from the last iteration as tab-separated
text, and ``final/centers.jsonl``, the means and counts after one additional iteration.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import aggregate_row, create_local_dataframe
from climasift.operators import lloyd, seeding
from climasift.operators.centers import Centers
from climasift.operators.lloyd import ClusterSummary, Iteration, LloydSettings
from climasift.operators.pointset import Features, PointSet
from climasift.operators.sampling import SEED
from climasift.presets import FEATURES
from climasift.sources import model_files
from climasift.sources.journal import Journal, Record
from climasift.sources.lines import LINE_ORDER, materialize_parsed
from climasift.sources.points import scan_points
from climasift.sources.sinks import write_parquet

log = logging.getLogger(__name__)

# Default settings. The strict variant fails on an empty cluster; the lenient variant tolerates one.
DEFAULT_K = 6
STRICT_SETTINGS = LloydSettings(max_iterations=20, tolerance=0.001, on_empty="error")
LENIENT_SETTINGS = replace(STRICT_SETTINGS, on_empty="keep")

# Full-archive settings: eight clusters initialized at random from the first points, with a loose tolerance.
PRODUCTION_K = 8
PRODUCTION_INIT_POOL_SIZE = 200_000
PRODUCTION_SETTINGS = LloydSettings(max_iterations=10, tolerance=0.02, on_empty="error")

# Center shifts below this threshold are floating-point error in the sums.
_NEGLIGIBLE_SHIFT = 1e-9


@dataclass(frozen=True)
class TrainingResult:
    """The published cluster summary, the iteration count, and the ranks of any randomly sampled initial centers."""

    summary: ClusterSummary
    iterations: int
    start_ranks: Sequence[int] = ()


@dataclass(frozen=True)
class _Checkpoint:
    iterations: int
    centers: Centers
    converged: bool = False


def _build_run_fingerprint(
    points: PointSet, init_params: Record, settings: LloydSettings
) -> Record:
    """Return everything that determines a run's result. The input is identified by its point count and checksum."""
    checksum_expr = (
        f"string(sum(CAST(xxhash64({points.layout.vector}) AS decimal(38))))"
    )
    input_stats = aggregate_row(
        points.rows, {"points": "count(*)", "checksum": checksum_expr}
    )
    return {
        "features": list(points.layout.names),
        **init_params,
        **asdict(settings),
        "input": input_stats.asDict(),
    }


def _save_checkpoint(
    journal: Journal, fingerprint: Record, checkpoint: _Checkpoint
) -> None:
    centers = {cluster: vector for cluster, *vector in checkpoint.centers.rows()}
    journal.write(
        checkpoint.iterations,
        {**fingerprint, "centers": centers, "converged": checkpoint.converged},
    )


def _load_checkpoint(journal: Journal, fingerprint: Record) -> _Checkpoint | None:
    latest_entry = journal.latest()
    if latest_entry is None:
        return None
    iteration_number, record = latest_entry
    if mismatched_fields := [
        name for name, value in fingerprint.items() if record.get(name) != value
    ]:
        raise ValueError(
            f"{journal.folder} holds a run with another {', '.join(mismatched_fields)}"
        )
    log.info("Resuming after iteration %d", iteration_number)
    rows = [(int(cluster), *vector) for cluster, vector in record["centers"].items()]
    return _Checkpoint(
        iteration_number,
        Centers.from_rows(fingerprint["features"], rows),
        record["converged"],
    )


def _train_and_publish(
    points: PointSet,
    init_params: Record,
    init_centers: Callable[[], Centers],
    output_dir: str,
    settings: LloydSettings,
    resumable: bool,
    halt_after: int | None = None,
) -> TrainingResult | None:
    spark = points.rows.sparkSession
    journal = Journal(spark, f"{output_dir}/iterations")
    fingerprint = (
        _build_run_fingerprint(points, init_params, settings) if resumable else None
    )
    saved_checkpoint = _load_checkpoint(journal, fingerprint) if resumable else None
    checkpoint = saved_checkpoint or _Checkpoint(0, init_centers())
    if not checkpoint.converged:
        for iteration in lloyd.kmeans_lloyd(
            points, checkpoint.centers, settings, checkpoint.iterations
        ):
            checkpoint = _Checkpoint(
                iteration.number, iteration.centers, iteration.converged
            )
            if resumable:
                _save_checkpoint(journal, fingerprint, checkpoint)
            if iteration.number == halt_after:
                return None
    model_files.write_centers_text(
        spark, checkpoint.centers, f"{output_dir}/centers.txt"
    )
    summary = lloyd.kmeans_final_summary(points, checkpoint.centers)
    model_files.write_centers_jsonl(spark, summary, f"{output_dir}/final/centers.jsonl")
    return TrainingResult(summary, checkpoint.iterations)


def cluster_lloyd(
    df: DataFrame,
    order_by: Sequence[str],
    output_dir: str,
    features: Features = FEATURES,
    k: int = DEFAULT_K,
    settings: LloydSettings = STRICT_SETTINGS,
    resumable: bool = False,
    halt_after: int | None = None,
) -> TrainingResult | None:
    """Train with the first ``k`` points as initial centers and publish the result.

    A ``resumable`` run checkpoints each completed iteration to ``<output_dir>/iterations`` and resumes
    from the latest checkpoint, raising ``ValueError`` if its settings or input differ. ``halt_after`` stops
    the run after that iteration and returns None, for training that must fit a time window.
    """
    init_params = {"k": k, "start": list(order_by)}
    with PointSet(df, features) as points:
        return _train_and_publish(
            points,
            init_params,
            lambda: seeding.init_first_k(points, k, order_by),
            output_dir,
            settings,
            resumable,
            halt_after,
        )


def run_text_training_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    k: int = DEFAULT_K,
    settings: LloydSettings = STRICT_SETTINGS,
    separator: str = ",",
    features: Sequence[str] = FEATURES,
    draw_among: int | None = None,
    seed: int = SEED,
    resumable: bool = False,
) -> TrainingResult:
    """Train on a numeric text file or a directory of them, parsing the text only once.

    The initial centers are the first ``k`` points ordered by path and line or, if ``draw_among`` is
    set, ``k`` points sampled at random from the first ``draw_among`` points.
    """
    parsed_df = materialize_parsed(scan_points(spark, input_path, features, separator))
    if draw_among is None:
        return cluster_lloyd(
            parsed_df, LINE_ORDER, output_dir, features, k, settings, resumable
        )
    with PointSet(parsed_df, features) as points:
        initial_centers, ranks = seeding.init_random_k(
            points, k, draw_among, LINE_ORDER, seed
        )
        result = _train_and_publish(
            points,
            {"k": k, "start": ranks},
            lambda: initial_centers,
            output_dir,
            settings,
            resumable,
        )
        return replace(result, start_ranks=ranks)


def build_history_table(
    spark: SparkSession, iterations: Sequence[Iteration]
) -> DataFrame:
    """Return one row per iteration: its number, maximum center shift, cost before the update, and convergence flag."""
    rows = [
        (
            step.number,
            step.max_shift if step.max_shift >= _NEGLIGIBLE_SHIFT else 0.0,
            step.totals.cost,
            step.converged,
        )
        for step in iterations
    ]
    return create_local_dataframe(
        spark, rows, "round_no int, max_shift double, cost double, converged boolean"
    )


def retrain_model(
    df: DataFrame,
    initial_centers: Centers,
    model_name: str,
    models_dir: str,
    settings: LloydSettings = LENIENT_SETTINGS,
) -> Iteration:
    """Warm-start training from a saved model's centers, preserving its cluster ids, and save a new model.

    The new model is written to ``<models_dir>/<model_name>`` with the schema of the saved centers table.
    """
    with PointSet(df, initial_centers.features) as points:
        last_iteration = lloyd.train(points, initial_centers, settings)
    model_df = model_files.model_to_table(
        df.sparkSession, model_name, last_iteration.centers
    )
    write_parquet(model_df.coalesce(1), f"{models_dir}/{model_name}")
    return last_iteration
