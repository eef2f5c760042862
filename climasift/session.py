"""Spark session configuration. These settings only tune performance; the library works without them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default file open cost is 4 MB. With many small text files this skews the scan partitions:
# most tasks get almost nothing to parse, while a few get entire large files.
TEXT_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "8k"}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Small Arrow batches let a task process one batch of points while the next is being transferred.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Raise the codegen cache above its default of 100 classes so multi-pass jobs reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up the checkpoints of aggregates that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """A builder with the recommended settings. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap file listing parallelism to avoid one task per small folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
