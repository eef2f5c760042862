"""Streaming jobs that update a model's cluster means and counts as points arrive."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from climasift import storage
from climasift.frames import create_local_dataframe, uniform_schema
from climasift.operators.assignment import assign_nearest
from climasift.operators.centers import Centers
from climasift.operators.lloyd import ClusterSummary
from climasift.operators.summaries import update_centroids
from climasift.sources import model_files
from climasift.sources.journal import Journal
from climasift.sources.points import parse_points
from climasift.streaming import runner

MEANS_FILE = "means.jsonl"


def _collect_summary(means: DataFrame, centers: Centers) -> ClusterSummary:
    """Collects the result of ``update_centroids``, at most one row per center, to the driver."""
    rows = sorted(means.collect())
    counts = np.array([row[-1] for row in rows], dtype=np.int64)
    return ClusterSummary(
        Centers.from_rows(centers.features, [row[:-1] for row in rows]), counts
    )


def stream_cluster_means(
    lines: DataFrame,
    centers: Centers,
    output: str,
    separator: str = ",",
    interval: str | None = None,
) -> StreamingQuery:
    """Assigns points to fixed centers and writes each cluster's running mean and count to ``<output>/means.jsonl``."""

    def write_means(means: DataFrame, _: int) -> None:
        model_files.write_centers_jsonl(
            means.sparkSession,
            _collect_summary(means, centers),
            f"{output}/{MEANS_FILE}",
        )

    labeled = assign_nearest(parse_points(lines, centers.features, separator), centers)
    writer = (
        update_centroids(labeled, centers.features)
        .writeStream.outputMode("complete")
        .foreachBatch(write_means)
    )
    return runner.start(writer, output, interval)


def read_means(spark: SparkSession, output: str, centers: Centers) -> DataFrame:
    """Reads the latest output of :func:`stream_cluster_means`, which is empty until the first point arrives."""
    path = f"{output}/{MEANS_FILE}"
    if not storage.exists(spark, path):
        return create_local_dataframe(
            spark,
            [],
            f"cluster int, {uniform_schema(centers.features, 'double')}, count bigint",
        )
    return model_files.read_centers_jsonl(spark, path, centers.features)


def online_kmeans(
    points: DataFrame,
    initial_centers: Centers,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Trains k-means on a stream in a single pass (MacQueen, 1967, applied per micro-batch).

    Each point is assigned to its nearest current center and never reassigned. Each center is the running
    mean of all points assigned to it. The model is saved to ``<output>/models`` after every batch.
    """

    def update_model(batch: DataFrame, batch_id: int) -> None:
        model = read_online_model(
            batch.sparkSession, output, initial_centers, before=batch_id
        )
        batch_means = update_centroids(
            assign_nearest(batch, model.centers), initial_centers.features
        )
        model = _merge_batch_summary(
            model, _collect_summary(batch_means, initial_centers)
        )
        record = {"centers": model.centers.rows(), "counts": model.counts.tolist()}
        _open_model_journal(batch.sparkSession, output).write(batch_id, record)

    return runner.start(points.writeStream.foreachBatch(update_model), output, interval)


def read_online_model(
    spark: SparkSession,
    output: str,
    initial_centers: Centers,
    before: int | None = None,
) -> ClusterSummary:
    """Reads the latest :func:`online_kmeans` model, or the model as of the start of batch ``before``."""
    entry = _open_model_journal(spark, output).latest(before)
    if entry is None:
        return ClusterSummary(
            initial_centers, np.zeros(len(initial_centers), dtype=np.int64)
        )
    return ClusterSummary(
        Centers.from_rows(initial_centers.features, entry[1]["centers"]),
        np.array(entry[1]["counts"]),
    )


def _merge_batch_summary(
    model: ClusterSummary, batch_summary: ClusterSummary
) -> ClusterSummary:
    vectors = model.centers.vectors.copy()
    counts = model.counts.copy()
    indices = np.searchsorted(model.centers.clusters, batch_summary.centers.clusters)
    counts[indices] += batch_summary.counts
    weights = (batch_summary.counts / counts[indices])[:, None]
    vectors[indices] = (1 - weights) * vectors[
        indices
    ] + weights * batch_summary.centers.vectors
    return ClusterSummary(replace(model.centers, vectors=vectors), counts)


def _open_model_journal(spark: SparkSession, output: str) -> Journal:
    return Journal(spark, f"{output}/models")
