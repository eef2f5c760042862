"""Shared utilities for streaming jobs: sources, query startup and idempotent sinks.

On restart, Spark replays the last uncommitted micro-batch with the same batch ID and the same
rows. Every sink here therefore either writes to a path derived from the batch ID or replaces
the whole table, so that a replay overwrites the previous attempt.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from climasift import storage
from climasift.session import default_settings
from climasift.sources.snapshots import SnapshotTable
from climasift.sources.tables import SCHEMAS

FILES_PER_BATCH = 1_000

# For jobs whose state grows with the input: store it in RocksDB rather than on the executor heap, and
# checkpoint only the changes from each batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory recursively, using the named table's declared schema."""
    return (
        _file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files from a directory recursively, with one ``line_text`` row per line."""
    return _file_stream_reader(spark, files_per_batch).text(input_dir).toDF("line_text")


def _file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # The default maxFileAge skips new files whose modification time is over a week older than the latest file's.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def deduplicate(df: DataFrame, key_columns: list[str] | None = None) -> DataFrame:
    """Drop duplicate rows. ``key_columns`` must identify a row, and are the only columns kept in streaming state.

    Unlike in a batch job, Spark shuffles every row of a stream before deduplicating. Duplicates are
    therefore reduced within each task first, so that a heavily repeated message does not cause skew.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            first_rows = indexed.group_by(
                key_columns or batch.schema.names, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under the output directory.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_with_large_state(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Call :func:`start` with :data:`LARGE_STATE_SETTINGS` as defaults. Session settings take precedence."""
    with default_settings(spark, LARGE_STATE_SETTINGS):
        return start(writer, output_dir, interval)


@contextmanager
def cached(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for the duration of a ``with`` block to avoid recomputing it for each action."""
    try:
        yield batch_df.persist()
    finally:
        batch_df.unpersist()


def batch_folder(table_path: str, batch_id: int) -> str:
    """Return the partition directory for one batch of an append-only table."""
    return f"{table_path}/batch={batch_id}"


def read_appended(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all rows appended to a Parquet table. The result is empty before the first batch."""
    paths = [table_path] if storage.exists(spark, table_path) else []
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def snapshot_writer(aggregated_df: DataFrame, table_path: str) -> DataStreamWriter:
    """Return a writer that saves the complete result of a streaming aggregation after every batch."""

    def write_snapshot(batch_df: DataFrame, _: int) -> None:
        SnapshotTable(batch_df.sparkSession, table_path).replace(batch_df)

    return aggregated_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)


def read_latest_snapshot(
    spark: SparkSession, table_path: str, schema: str
) -> DataFrame:
    """Read the latest snapshot written by :func:`snapshot_writer`. The result is empty before the first batch."""
    return SnapshotTable(spark, table_path, schema).read()
