"""File formats for model artifacts: feature statistics and cluster centers.

Each artifact is a few kilobytes regardless of data size, and is written as a single plain file that
other tools can open. Numbers are written at full precision, so they round-trip exactly.
"""

from __future__ import annotations

import csv
import io
import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from climasift import storage
from climasift.frames import select, uniform_schema
from climasift.functions.sql import literal
from climasift.operators.centers import Centers, collect_model_rows
from climasift.operators.lloyd import ClusterSummary
from climasift.operators.scaling import Scale, Scales
from climasift.operators.statistics import FeatureStats, Stats

STATS_FOLDER = "_stats"


def write_stats_json(spark: SparkSession, stats: Stats, path: str) -> None:
    """Write a JSON object that maps each feature to its mean, std, min, max and count."""
    fields = ("mean", "std", "min", "max", "count")
    content = {
        name: {field: getattr(col_stats, field) for field in fields}
        for name, col_stats in stats.items()
    }
    storage.write_json_atomic(spark, path, content)


def read_stats_json(spark: SparkSession, path: str) -> Stats:
    """Read the statistics written by :func:`write_stats_json`."""
    return {
        name: FeatureStats(**fields)
        for name, fields in json.loads(storage.read_text(spark, path)).items()
    }


def write_stats_csv(spark: SparkSession, scales: Scales, folder: str) -> None:
    """Writes ``_stats/mean.csv`` and ``_stats/std.csv``, a row per feature, under an unnamed first column.

    No reader takes them for data in the same folder.
    """
    for field in ("mean", "std"):
        content = io.StringIO()
        rows = [
            ("", field),
            *((name, getattr(scale, field)) for name, scale in scales.items()),
        ]
        csv.writer(content, lineterminator="\n").writerows(rows)
        storage.write_text_atomic(
            spark, f"{folder}/{STATS_FOLDER}/{field}.csv", content.getvalue()
        )


def read_stats_csv(spark: SparkSession, folder: str) -> dict[str, Scale]:
    """Read the scaling parameters written by :func:`write_stats_csv`."""

    def read_statistic(field: str) -> dict[str, float]:
        _, *rows = csv.reader(
            io.StringIO(
                storage.read_text(spark, f"{folder}/{STATS_FOLDER}/{field}.csv")
            )
        )
        return {name: float(value) for name, value in rows}

    stds = read_statistic("std")
    return {
        name: Scale(mean, stds[name]) for name, mean in read_statistic("mean").items()
    }


def _centers_to_dicts(centers: Centers) -> list[dict[str, float]]:
    return [
        dict(zip(("cluster", *centers.features), row, strict=True))
        for row in centers.rows()
    ]


def write_centers_json(spark: SparkSession, centers: Centers, path: str) -> None:
    """Write a JSON array with one object per center: ``cluster`` and the features."""
    storage.write_json_atomic(spark, path, _centers_to_dicts(centers))


def read_centers_json(
    spark: SparkSession, path: str, features: Sequence[str]
) -> DataFrame:
    """Read the output of :func:`write_centers_json` into a DataFrame."""
    return spark.read.json(
        path,
        f"cluster int, {uniform_schema(features, 'double')}",
        multiLine=True,
        mode="FAILFAST",
    )


def write_centers_jsonl(
    spark: SparkSession, summary: ClusterSummary, path: str
) -> None:
    """Write one JSON line per center: ``cluster``, the features and ``count``."""
    centers_with_counts = zip(
        _centers_to_dicts(summary.centers), summary.counts.tolist(), strict=True
    )
    storage.write_text_atomic(
        spark,
        path,
        "".join(
            json.dumps({**center, "count": count}) + "\n"
            for center, count in centers_with_counts
        ),
    )


def read_centers_jsonl(
    spark: SparkSession, path: str, features: Sequence[str]
) -> DataFrame:
    """Read the output of :func:`write_centers_jsonl` into a DataFrame."""
    return spark.read.json(
        path,
        f"cluster int, {uniform_schema(features, 'double')}, count bigint",
        mode="FAILFAST",
    )


def write_centers_text(spark: SparkSession, centers: Centers, path: str) -> None:
    """Write one line per center: the cluster number, a tab, and the comma-separated values."""
    lines = (
        f"{cluster}\t{','.join(map(repr, values))}\n"
        for cluster, *values in centers.rows()
    )
    storage.write_text_atomic(spark, path, "".join(lines))


def read_centers_text(
    spark: SparkSession, path: str, features: Sequence[str]
) -> DataFrame:
    """Read the output of :func:`write_centers_text` into a DataFrame, from one file or a folder of part files."""
    lines = spark.read.csv(
        path, "cluster int, vector string", sep="\t", mode="FAILFAST"
    )
    values = f"from_csv(vector, {literal(uniform_schema(features, 'double'))}, map('mode', 'FAILFAST'))"
    return lines.selectExpr("cluster", f"inline(array({values}))")


def models_from_table(
    saved_centers: DataFrame, features: Sequence[str]
) -> dict[str, Centers]:
    """Collect a table of ``model_name``, ``cluster_no`` and the features into models keyed by name."""
    rows_by_model = defaultdict(list)
    for name, *row in collect_model_rows(
        select(saved_centers, ["model_name", "cluster_no", *features])
    ):
        rows_by_model[name].append(row)
    return {
        name: Centers.from_rows(features, rows)
        for name, rows in sorted(rows_by_model.items())
    }


def model_to_table(spark: SparkSession, name: str, centers: Centers) -> DataFrame:
    """Convert a model to a DataFrame with the schema that :func:`models_from_table` expects."""
    return centers.to_frame(spark).selectExpr(
        f"{literal(name)} AS model_name",
        "bigint(cluster) AS cluster_no",
        "* EXCEPT (cluster)",
    )


def scales_from_table(saved_scales: DataFrame) -> dict[str, Scale]:
    """Collect a table of ``feature``, ``mean`` and ``std`` into scaling parameters keyed by feature."""
    return {
        name: Scale(mean, std)
        for name, mean, std in collect_model_rows(
            saved_scales.select("feature", "mean", "std")
        )
    }
