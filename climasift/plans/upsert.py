"""Upsert readings into a table that holds one current reading per site and day.

Feed messages take precedence over archive rows, later messages take precedence over earlier ones,
and ties are broken by the highest id. Because this is a total order, merges are idempotent and
independent of arrival order.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climasift.frames import (
    aggregate_row,
    max_row_per_key,
    select,
    uniform_schema,
    with_columns,
)
from climasift.functions import sql
from climasift.operators.cleaning import replace_sentinels
from climasift.operators.lookup import can_broadcast
from climasift.presets import COORDINATES, FEATURES, MISSING_CODE
from climasift.sources.sinks import write_parquet
from climasift.sources.snapshots import SnapshotTable
from climasift.storage import materialize, scratch_scope

KEY = (*COORDINATES, "obs_date")
VALUES = tuple(name for name in FEATURES if name not in KEY)

_PRECEDENCE = ("sent_at", "origin_id", "origin")
_SCHEMA = f"obs_date date, {uniform_schema(FEATURES, 'double')}, sent_at timestamp_ntz, origin_id bigint, origin string"
# Estimated size of one key in a broadcast hash table.
_KEY_BYTES = 64
# Files under this size are compacted when their partition is rewritten, so that merges do not accumulate small files.
_SMALL_FILE_BYTES = 8 * 2**20
# About 200 MB of Parquet.
_PARTITION_ROWS = 4_000_000


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme that splits each period of ``days`` days into ``site_buckets`` hash buckets by site.

    A merge rewrites every affected partition, so aim for a few hundred megabytes each: for
    100 TB over four years, use one day and 256 buckets.
    """

    days: int = 32
    site_buckets: int = 1

    @classmethod
    def suited_to(
        cls, readings: DataFrame, partition_rows: int = _PARTITION_ROWS
    ) -> PartitionLayout:
        """Return the coarsest layout with at most ``partition_rows`` rows per partition at the mean daily volume."""
        daily_rows_expr = "greatest(count(obs_date) / greatest(approx_count_distinct(obs_date), 1), 1)"
        daily_rows = aggregate_row(readings, {"rate": daily_rows_expr}).rate
        return cls(
            min(max(int(partition_rows / daily_rows), 1), cls.days),
            math.ceil(daily_rows / partition_rows),
        )

    @property
    def part(self) -> str:
        """The SQL expression for a reading's partition name."""
        # Adding zero normalizes -0.0 to 0.0, as the two hash differently.
        site_key = ", ".join(f"{name} + 0D" for name in COORDINATES)
        return f"concat(floor(unix_date(obs_date) / {self.days}), '-', pmod(xxhash64({site_key}), {self.site_buckets}))"


def archive_readings(observations: DataFrame) -> DataFrame:
    """Convert archive rows to the table schema. Their null ``sent_at`` ranks below every feed message."""
    return _prepare_readings(
        observations, "CAST(NULL AS timestamp_ntz)", "row_id", "'archive'"
    )


def feed_readings(feed: DataFrame) -> DataFrame:
    """Convert feed messages to the table schema."""
    return _prepare_readings(feed, "sent_at", "message_id", "'feed'")


def _prepare_readings(df: DataFrame, *precedence_exprs: str) -> DataFrame:
    normalized_df = replace_sentinels(df, FEATURES, MISSING_CODE)
    return select(
        normalized_df,
        [*KEY, *VALUES],
        dict(zip(_PRECEDENCE, precedence_exprs, strict=True)),
    )


def upsert_readings(
    readings: DataFrame,
    table_dir: str,
    delivery: str,
    layout: PartitionLayout | None = None,
) -> None:
    """Upsert readings into the table in ``table_dir``. The first upsert creates it and permanently sets its ``layout``.

    If ``layout`` is omitted, a new table's layout is derived from its first batch of readings.

    The change is committed atomically. Only affected partitions are read, and within them only rows
    matching an incoming key are ranked. Readings without a site or date are quarantined in
    ``<table_dir>/unkeyed/delivery=<delivery>``.
    """
    spark = readings.sparkSession
    has_key = sql.all_of(f"{name} IS NOT NULL" for name in KEY)
    write_parquet(
        readings.where(f"NOT {has_key}"), f"{table_dir}/unkeyed/delivery={delivery}"
    )

    table = _table(spark, table_dir)
    updates_df = _deduplicate_by_precedence(readings.where(has_key))
    layout = (
        PartitionLayout(**table.note)
        if table.exists
        else layout or PartitionLayout.suited_to(readings)
    )
    with scratch_scope(spark):
        merged_df = (
            _merge_affected_partitions(table, updates_df, layout)
            if table.parts
            else _rebalance_partitions(updates_df, layout)
        )
        table.replace(merged_df, layout.part, note=asdict(layout))


def read_current_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table: site, date, ``origin`` (``feed`` or ``archive``), ``origin_id`` and the remaining features."""
    return select(
        _table(spark, table_dir).read(), [*KEY, "origin", "origin_id", *VALUES]
    )


def _merge_affected_partitions(
    table: SnapshotTable, updates_df: DataFrame, layout: PartitionLayout
) -> DataFrame:
    """Return the merged contents of the partitions affected by ``updates_df``, which must have one row per key."""
    updates_df = materialize(updates_df, "delivery")
    partition_counts = dict(updates_df.groupBy(F.expr(layout.part)).count().collect())
    keys_df = updates_df.select(*KEY)
    if can_broadcast(
        updates_df.sparkSession, _KEY_BYTES * sum(partition_counts.values())
    ):
        keys_df = F.broadcast(keys_df)

    existing_df = table.read(partition_counts)
    is_small_file = f"_metadata.file_size < {_SMALL_FILE_BYTES}"
    upserted_df = _deduplicate_by_precedence(
        existing_df.join(keys_df, list(KEY), "left_semi").unionByName(updates_df)
    )
    small_files_df, large_files_df = (
        existing_df.where(f"{negation} {is_small_file}").join(
            keys_df, list(KEY), "left_anti"
        )
        for negation in ("", "NOT")
    )
    return _rebalance_partitions(
        upserted_df.unionByName(small_files_df), layout
    ).unionByName(large_files_df)


def _deduplicate_by_precedence(readings: DataFrame) -> DataFrame:
    return max_row_per_key(readings, KEY, [*_PRECEDENCE, *VALUES])


def _rebalance_partitions(readings: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Shuffle rows by table partition. Adaptive query execution splits large partitions across tasks."""
    return (
        with_columns(readings, {"_part": layout.part})
        .hint("rebalance", "_part")
        .drop("_part")
    )


def _table(spark: SparkSession, table_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{table_dir}/current", _SCHEMA)
