"""Incrementally load a cleaned table using file-level change detection.

A file's humidity unit is inferred from all of its rows, so a changed file is reprocessed in
full. Unchanged files are never cleaned twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import aggregate, create_local_dataframe, select, with_columns
from climasift.functions import sql
from climasift.operators.lookup import Lookup
from climasift.plans.clip import clean_clip
from climasift.presets import CLIP, ClipRules
from climasift.sources.sinks import write_parquet
from climasift.sources.snapshots import SnapshotTable

SOURCE_COLUMN = "source_file"

# Maximum number of table partitions per load. Each groups files that were co-located in the input.
# Adding files rewrites nothing, and replacing one rewrites only the partition that contained it.
_PARTS_PER_LOAD = 1024
_MANIFEST_SCHEMA = (
    f"{SOURCE_COLUMN} string, row_count bigint, checksum bigint, load_part string"
)


def load_changed_files(
    archive_df: DataFrame, table_dir: str, rules: ClipRules = CLIP
) -> DataFrame:
    """Clean the new or changed files in ``archive_df`` and load them into the table in ``table_dir``.

    Returns each file's ``action``: ``added``, ``replaced`` or ``unchanged``. Previously loaded files
    that are missing from the archive are retained. The manifest path includes the table version,
    so both are committed atomically and an interrupted load is safe to retry.
    """
    spark = archive_df.sparkSession
    table = _table(spark, table_dir)
    next_version = table.version + 1
    file_lookup = Lookup.of(
        _detect_file_changes(archive_df, loaded_files(spark, table_dir), next_version),
        SOURCE_COLUMN,
        "row_count",
    )
    changed_files = file_lookup.where("action != 'unchanged'")
    unchanged_files = file_lookup.where("action = 'unchanged'")

    # Added files have no previous partition and appear here as None.
    stale_partitions = {
        partition
        for (partition,) in changed_files.table.select("earlier_part")
        .distinct()
        .collect()
    }
    if stale_partitions or not table.exists:
        cleaned_df = clean_clip(
            changed_files.join(archive_df, {"load_part": "load_part"}),
            SOURCE_COLUMN,
            rules,
        )
        if stale_partitions & table.parts:
            cleaned_df = cleaned_df.unionByName(
                unchanged_files.join(table.read(stale_partitions), {})
            )
        write_parquet(
            file_lookup.table.drop("action", "earlier_part"),
            _manifest_path(table_dir, next_version),
        )
        table.replace(cleaned_df, "load_part", stale_partitions)
    return select(file_lookup.table, [SOURCE_COLUMN, "action"])


def _detect_file_changes(
    archive_df: DataFrame, manifest_df: DataFrame, version: int
) -> DataFrame:
    """Return the updated manifest, with each file's ``action`` and ``earlier_part``."""
    fingerprint_exprs = {
        "rows_now": "count(*)",
        "checksum_now": f"bit_xor(xxhash64({sql.names(sorted(archive_df.columns))}))",
        "part_now": f"concat({version}, '-', min(_task) % {_PARTS_PER_LOAD})",
    }
    fingerprints_df = aggregate(
        with_columns(archive_df, {"_task": "spark_partition_id()"}),
        [SOURCE_COLUMN],
        fingerprint_exprs,
    )
    change_conditions = {
        "added": "load_part IS NULL",
        "replaced": "rows_now != row_count OR checksum_now != checksum",
    }
    manifest_exprs = {
        "row_count": "coalesce(rows_now, row_count)",
        "checksum": "coalesce(checksum_now, checksum)",
        "load_part": f"IF({sql.any_of(change_conditions.values())}, part_now, load_part)",
        "earlier_part": "load_part",
        "action": sql.first_label(change_conditions, "unchanged"),
    }
    return select(
        fingerprints_df.join(manifest_df, SOURCE_COLUMN, "full"),
        [SOURCE_COLUMN],
        manifest_exprs,
    )


def read_cleaned_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current snapshot of the cleaned table."""
    return _table(spark, table_dir).read().drop("load_part")


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the manifest of loaded files, with each file's raw row count, checksum and partition."""
    table = _table(spark, table_dir)
    if not table.exists:
        return create_local_dataframe(spark, [], _MANIFEST_SCHEMA)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        _manifest_path(table_dir, table.version)
    )


def _table(spark: SparkSession, table_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{table_dir}/cleaned")


def _manifest_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/loaded_files/load-{version:06d}"
