"""Assigns rows to their nearest cluster center using a projection, with no join or shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climasift.frames import select, with_columns, with_columns_once
from climasift.functions import kernels, sql
from climasift.functions.sql import literal, quote
from climasift.operators.centers import Centers
from climasift.operators.pointset import PointLayout

# Limit on centers times features. Far above this, the generated method is too large for the JVM
# to JIT-compile and runs about 20x slower.
MAX_UNROLLED_TERMS = 128


def assign_nearest(
    df: DataFrame,
    centers: Centers,
    cluster_col: str = "cluster",
    squared_distance_col: str = "squared_distance",
    layout: PointLayout | None = None,
) -> DataFrame:
    """Filter to valid points and add the nearest cluster ID and the squared distance to its center.

    Ties resolve to the lowest cluster ID. By default, points are read from the ``centers.features``
    columns. Supports streaming DataFrames.
    """
    is_point = (layout or PointLayout.of(centers.features)).is_point
    return assign_nearest_where(
        df.where(is_point), "true", centers, cluster_col, squared_distance_col, layout
    )


def assign_nearest_where(
    df: DataFrame,
    condition: str,
    centers: Centers,
    cluster_col: str = "cluster",
    squared_distance_col: str = "squared_distance",
    layout: PointLayout | None = None,
) -> DataFrame:
    """Assign clusters to rows matching ``condition``, which must be valid points. Other rows are kept with nulls."""
    if not centers.clusters:
        raise ValueError("Cannot label points with a model that has no centers")
    default_layout = PointLayout.of(centers.features)
    if layout in (None, default_layout) and centers.vectors.size <= MAX_UNROLLED_TERMS:
        assigned_df = _assign_by_expression(df, centers)
    else:
        assigned_df = _assign_by_kernel(
            df, f"IF({condition}, {(layout or default_layout).vector}, NULL)", centers
        )
    exprs = {
        cluster_col: f"IF({condition}, _cluster, NULL)",
        squared_distance_col: f"IF({condition}, _distance, NULL)",
    }
    return select(
        assigned_df, [name for name in df.columns if name not in exprs], exprs
    )


def _assign_by_expression(df: DataFrame, centers: Centers) -> DataFrame:
    # Make the inputs non-nullable to avoid null checks in the generated code.
    inputs = {
        f"_x{i}": f"coalesce(double({quote(name)}), 0D)"
        for i, name in enumerate(centers.features)
    }
    distances = sql.array(
        " + ".join(
            f"({x} - {literal(c)}) * ({x} - {literal(c)})"
            for x, c in zip(inputs, center, strict=True)
        )
        for center in centers.vectors
    )
    # Spark's subexpression elimination computes the repeated distances once, in a separate method. This
    # keeps the generated method for the surrounding joins and aggregates small enough to compile.
    nearest_expr = sql.struct(
        {
            "at": f"array_position({distances}, array_min({distances}))",
            "distance": f"array_min({distances})",
        }
    )
    nearest_df = with_columns(with_columns(df, inputs), {"_nearest": nearest_expr})
    cluster_expr = f"element_at({sql.array(f'int({cluster_id})' for cluster_id in centers.clusters)}, int(_nearest.at))"
    return with_columns_once(
        nearest_df, {"_cluster": cluster_expr, "_distance": "_nearest.distance"}
    )


def _assign_by_kernel(df: DataFrame, vector_expr: str, centers: Centers) -> DataFrame:
    cluster_ids = np.array(centers.clusters, dtype=np.int32)
    vectors = centers.vectors

    @F.arrow_udf("_cluster int, _distance double")
    def find_nearest(points: pa.Array) -> pa.Array:
        valid_mask = points.is_valid().to_numpy(zero_copy_only=False)
        labels = np.zeros(len(points), np.int32)
        distances = np.zeros(len(points))
        if valid_mask.any():
            block = kernels.to_block(points.drop_null()).astype(float)
            nearest_indices = kernels.nearest(block, vectors)[0].argmax(axis=0)
            labels[valid_mask] = cluster_ids[nearest_indices]
            # Sum term by term in feature order so the result is bit-identical to the SQL expression.
            distances[valid_mask] = sum(np.square(block - vectors[nearest_indices].T))
        return pa.StructArray.from_arrays(
            [labels, distances], ["_cluster", "_distance"]
        )

    return df.withColumn("_nearest", find_nearest(F.expr(vector_expr))).select(
        "*", "_nearest.*"
    )
