"""Cluster centers of a k-means model, small enough to fit in driver memory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row, SparkSession

from climasift.frames import create_local_dataframe, select, uniform_schema

# Centers are serialized with every task, so cap the model size at 64 MB of doubles.
MAX_MODEL_VALUES = 8 * 2**20


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster centers, where ``vectors[i]`` is the center of cluster ``clusters[i]`` in ``features`` order.

    Cluster IDs are sorted ascending, so breaking ties by first center selects the lowest ID.
    """

    features: tuple[str, ...]
    clusters: tuple[int, ...]
    vectors: np.ndarray

    def __post_init__(self) -> None:
        if self.vectors.shape != (len(self.clusters), len(self.features)):
            raise ValueError(
                f"Expected {len(self.clusters)} centers of {len(self.features)} values each"
            )
        if list(self.clusters) != sorted(set(self.clusters)):
            raise ValueError(
                f"Cluster numbers must be distinct and ascending: {self.clusters}"
            )
        if self.vectors.size > MAX_MODEL_VALUES:
            raise ValueError(f"A model may hold at most {MAX_MODEL_VALUES} values")
        if not np.isfinite(self.vectors).all():
            raise ValueError("Centers must be finite")

    def __len__(self) -> int:
        return len(self.clusters)

    @classmethod
    def numbered(cls, features: Sequence[str], vectors: ArrayLike) -> Centers:
        """Create centers with sequential cluster IDs starting at 0."""
        matrix = np.array(vectors, dtype=float)
        return cls(tuple(features), tuple(range(len(matrix))), matrix)

    @classmethod
    def from_rows(cls, features: Sequence[str], rows: Iterable[Sequence]) -> Centers:
        """Create centers from ``(cluster_id, *feature_values)`` rows in any order."""
        sorted_rows = sorted(rows, key=lambda row: row[0])
        vectors = np.array([row[1:] for row in sorted_rows], dtype=float).reshape(
            len(sorted_rows), len(features)
        )
        return cls(tuple(features), tuple(row[0] for row in sorted_rows), vectors)

    @classmethod
    def from_frame(
        cls, df: DataFrame, features: Sequence[str], cluster_col: str = "cluster"
    ) -> Centers:
        """Create centers from a DataFrame with one row per center."""
        return cls.from_rows(
            features, collect_model_rows(select(df, [cluster_col, *features]))
        )

    def rows(self) -> list[list]:
        """Return one ``[cluster_id, *feature_values]`` row per center; the inverse of :meth:`from_rows`."""
        return [
            [cluster_id, *vector]
            for cluster_id, vector in zip(
                self.clusters, self.vectors.tolist(), strict=True
            )
        ]

    def only(self, mask: np.ndarray) -> Centers:
        """Return the centers selected by a boolean mask, preserving their cluster IDs."""
        return Centers(
            self.features,
            tuple(np.array(self.clusters)[mask].tolist()),
            self.vectors[mask],
        )

    def shifts_from(self, previous: Centers) -> np.ndarray:
        """Return each center's Euclidean distance from the center with the same cluster ID in ``previous``."""
        index_by_id = {cluster_id: i for i, cluster_id in enumerate(previous.clusters)}
        return np.linalg.norm(
            self.vectors - previous.vectors[[index_by_id[c] for c in self.clusters]],
            axis=1,
        )

    def to_frame(
        self, spark: SparkSession, extra: Mapping[str, ArrayLike] | None = None
    ) -> DataFrame:
        """Return a DataFrame with one row per center: ``cluster``, the features and any ``extra`` columns.

        ``extra`` maps a DDL column definition such as ``"count bigint"`` to a scalar or one value per center.
        """
        extra = extra or {}
        columns = [
            np.broadcast_to(values, len(self)).tolist() for values in extra.values()
        ]
        rows = [
            [*row, *values] for row, *values in zip(self.rows(), *columns, strict=True)
        ]
        return create_local_dataframe(
            spark,
            rows,
            ", ".join(["cluster int", uniform_schema(self.features, "double"), *extra]),
        )


def collect_model_rows(df: DataFrame) -> list[Row]:
    """Collect model parameters to the driver, raising if there are too many rather than running out of memory."""
    max_rows = MAX_MODEL_VALUES // len(df.columns)
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"A model table of {len(df.columns)} columns may have at most {max_rows} rows"
        )
    return rows


def max_centroid_shift(old: Centers, new: Centers) -> float:
    """Return the maximum Euclidean distance any center moved from ``old`` to ``new``."""
    return float(new.shifts_from(old).max())
