"""Incrementally ingests CSV files, applying the clipping rules and updating the feature statistics.

Spark's file source skips zero-byte files and names that start with ``_`` or ``.``. The stream is therefore only
used as a polling trigger: each trigger compares the folder listing with a manifest of already ingested files.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from climasift import storage
from climasift.frames import create_local_dataframe
from climasift.operators import statistics
from climasift.operators.statistics import FeatureStats, Stats
from climasift.plans import clip
from climasift.presets import CLIP, ClipRules
from climasift.sources.delimited import CSV_SUFFIX, CsvFiles
from climasift.sources.journal import Journal
from climasift.sources.lines import TextFolder
from climasift.sources.model_files import read_stats_json, write_stats_json
from climasift.sources.sinks import write_parquet
from climasift.streaming import runner


def ingest_csv(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    rules: ClipRules = CLIP,
    files_per_batch: int = runner.FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Polls ``landing_dir`` non-recursively for new CSV files, which must be complete when they appear.

    Each batch is appended to ``<output>/cleaned`` and ``<output>/file_report``. Its moments are
    merged into the running statistics, so ``<output>/feature_stats.json`` covers all rows without
    rescanning earlier data. Scratch space is cleaned up after each batch.
    """

    def ingest_pending_files(trigger_batch: DataFrame, _: int) -> None:
        while _ingest_next_batch(
            trigger_batch.sparkSession, landing_dir, output, rules, files_per_batch
        ):
            pass

    triggers = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return runner.start(
        triggers.writeStream.foreachBatch(ingest_pending_files),
        storage.create_scratch_folder(spark, "ticks"),
        interval,
    )


def _ingest_next_batch(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    rules: ClipRules,
    files_per_batch: int,
) -> bool:
    """Ingests the next batch of new files and returns whether there were any.

    Writing the moments commits the batch. A restart reprocesses an uncommitted batch and overwrites its output.
    """
    moments_journal = Journal(spark, f"{output}/_moments")
    last_batch_id, previous_stats = moments_journal.latest() or (-1, {})
    batch_id = last_batch_id + 1
    ingested_files = _read_ingested_files(spark, output, range(batch_id))
    new_files = (
        TextFolder(spark, landing_dir, CSV_SUFFIX, recursive=False)
        .files()
        .join(ingested_files, "file_path", "left_anti")
    )
    paths = [
        row.file_path for row in new_files.orderBy("file_path").take(files_per_batch)
    ]
    if not paths:
        return False

    with storage.scratch_scope(spark):
        files = CsvFiles.from_folder(
            spark, landing_dir, recursive=False, allow_none=True, only=paths
        )
        cleaned = clip.load_files(
            files, runner.batch_folder(f"{output}/file_report", batch_id), rules
        )
        clip.write_features(
            cleaned,
            runner.batch_folder(f"{output}/cleaned", batch_id),
            ["file_path"],
            rules,
        )
        batch_stats = statistics.feature_stats(cleaned, rules.features)
    batch_files = create_local_dataframe(
        spark, zip(paths), "file_path string"
    ).coalesce(1)
    covered_files = _read_ingested_files(
        spark, output, range(_first_covered_batch(batch_id), batch_id)
    )
    write_parquet(
        batch_files.union(covered_files),
        runner.batch_folder(f"{output}/_taken", batch_id),
    )
    stats = statistics.merge_stats(
        {name: FeatureStats(**fields) for name, fields in previous_stats.items()},
        batch_stats,
    )
    write_stats_json(
        spark, statistics.replace_zero_std(stats), f"{output}/{clip.STATS_FILE}"
    )
    moments_journal.write(
        batch_id, {name: asdict(column_stats) for name, column_stats in stats.items()}
    )
    return True


def _first_covered_batch(batch_id: int) -> int:
    """Returns the first batch ID covered by the file manifest of ``batch_id``.

    Manifests cover batch ranges as in a Fenwick tree, so years of history can be read from about twenty folders.
    """
    return batch_id & (batch_id + 1)


def _read_ingested_files(
    spark: SparkSession, output: str, batch_ids: range
) -> DataFrame:
    folders, batch_id = [], batch_ids.stop - 1
    while batch_id >= batch_ids.start:
        folders.append(runner.batch_folder(f"{output}/_taken", batch_id))
        batch_id = _first_covered_batch(batch_id) - 1
    return spark.read.schema("file_path string").parquet(*folders)


def read_stats(spark: SparkSession, output: str) -> Stats:
    """Reads the cumulative feature statistics for all rows cleaned by :func:`ingest_csv`."""
    path = f"{output}/{clip.STATS_FILE}"
    return read_stats_json(spark, path) if storage.exists(spark, path) else {}
