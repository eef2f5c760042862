"""Brute-force reference implementations and shared test utilities."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from climasift.frames import create_local_dataframe, uniform_schema
from climasift.presets import FEATURES
from tests.compare import run_sql


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def make_points_df(
    spark: SparkSession, points: Sequence[Sequence[float]], partitions: int = 3
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of the points with their index as ``id``, and the feature column names."""
    columns = [f"x{i}" for i in range(len(points[0]))]
    indexed_rows = [(index, *map(float, point)) for index, point in enumerate(points)]
    return (
        create_local_dataframe(
            spark, indexed_rows, f"id bigint, {uniform_schema(columns, 'double')}"
        ).repartition(partitions),
        columns,
    )


def collect_matrix(df: DataFrame, columns: Sequence[str] = FEATURES) -> np.ndarray:
    """Collect the given columns as a matrix, ordered by cluster."""
    return np.array([row[1:] for row in rows(df, "cluster", *columns)], dtype=float)


def sql_matrix(query: str, data_dir: str) -> np.ndarray:
    """Return the result of a DuckDB query as a matrix."""
    return run_sql(query, data_dir).to_pandas().to_numpy(dtype=float)


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write text files keyed by relative path and return the directory."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def read_csv_folder(directory: Path) -> list[dict[str, str]]:
    """Read the records from all CSV part files under a directory, without Spark."""
    records = []
    for part_path in sorted(directory.rglob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance. Ties go to the lowest index."""
    distances = np.square(points[:, None, :] - centers[None, :, :]).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def means(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the centers after one Lloyd iteration. Empty clusters keep their center."""
    labels, _ = nearest(points, centers)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else center
            for i, center in enumerate(centers)
        ]
    )


def lloyd(
    points: np.ndarray, centers: np.ndarray, max_iterations: int, tolerance: float
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centers and the iteration count."""
    for iteration in range(1, max_iterations + 1):
        previous_centers = centers
        centers = means(points, centers)
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= tolerance:
            return centers, iteration
    return centers, max_iterations


def silhouettes(
    points: np.ndarray, labels: np.ndarray, squared: bool = True
) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise distances."""
    _, labels = np.unique(labels, return_inverse=True)
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels, strict=True)):
        distances = np.square(points - point).sum(axis=1)
        sums = np.bincount(labels, distances if squared else np.sqrt(distances))
        a = sums[label] / max(sizes[label] - 1, 1)
        b = np.delete(sums / sizes, label).min()
        scores[i] = 0 if sizes[label] == 1 or a == b else (b - a) / max(a, b)
    return scores


def assert_converged(
    points: np.ndarray,
    centers: np.ndarray,
    cluster_sizes: Sequence[int] | None = None,
    gain: float = 0.01,
) -> None:
    """Assert that centers are distinct, sizes match, and another update's relative cost drop is at most ``gain``."""
    labels, distances = nearest(points, centers)
    assert len(np.unique(centers, axis=0)) == len(centers)
    assert (
        np.square(points - means(points, centers)[labels]).sum()
        >= (1 - gain) * distances.sum()
    )
    if cluster_sizes is not None:
        assert (
            list(cluster_sizes) == np.bincount(labels, minlength=len(centers)).tolist()
        )
        assert min(cluster_sizes) > 0


def assert_near_rank(
    values: np.ndarray,
    estimate: float,
    probability: float,
    relative_error: float = 1e-4,
) -> None:
    """Assert that the quantile ``estimate`` occurs in ``values`` within ``relative_error`` of the target rank."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    rank_tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= probability * len(values)
        <= max_rank + rank_tolerance
    )
