"""Streaming jobs over the readings feed that accept arbitrarily late messages.

To deduplicate without a watermark, these jobs retain one small state entry per message or reading
indefinitely. ``streaming.closed_days`` limits lateness in exchange for bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from climasift.frames import aggregate, existing_columns, select, uniform_schema
from climasift.operators.assignment import assign_nearest
from climasift.operators.cleaning import replace_sentinels
from climasift.operators.columns import union_by_name
from climasift.plans import upsert, zfilter
from climasift.plans.regimes import SCORED, RegimeModel, label_messages
from climasift.presets import ZFILTER, ZFilterRules
from climasift.sources.sinks import write_parquet
from climasift.streaming import runner

DAILY_REGIMES_SCHEMA = (
    "obs_date date, cluster int, messages bigint, mean_distance double"
)


def score_feed(
    feed: DataFrame,
    model: RegimeModel,
    output: str,
    rules: ZFilterRules = ZFILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicates messages and appends each to ``<output>/scored`` with its regime, or to ``<output>/quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_scored = f"status = '{SCORED}'"
        with runner.cached(batch):
            write_parquet(
                batch.where(is_scored),
                runner.batch_folder(f"{output}/scored", batch_id),
            )
            write_parquet(
                batch.where(f"NOT {is_scored}"),
                runner.batch_folder(f"{output}/quarantine", batch_id),
            )

    writer = label_messages(
        runner.deduplicate(feed, ["message_id"]), model, rules
    ).writeStream.foreachBatch(write_batch)
    return runner.start_with_large_state(feed.sparkSession, writer, output, interval)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Reads the union of the scored and quarantined messages written by :func:`score_feed`."""
    schema = "message_id bigint, status string, cluster int, distance double"
    return union_by_name(
        runner.read_appended(spark, f"{output}/{table}", schema)
        for table in ("scored", "quarantine")
    )


def distinct_readings(
    feed: DataFrame,
    output: str,
    rules: ZFilterRules = ZFILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicates readings by date and features, ignoring message IDs, and appends them to ``<output>/readings``."""
    readings = replace_sentinels(
        select(feed, ["obs_date", *rules.features]), rules.features, rules.missing_codes
    )
    writer = (
        runner.deduplicate(readings)
        .writeStream.format("parquet")
        .option("path", f"{output}/readings")
    )
    return runner.start_with_large_state(feed.sparkSession, writer, output, interval)


def read_distinct_readings(
    spark: SparkSession, output: str, rules: ZFilterRules = ZFILTER
) -> DataFrame:
    """Reads the table written by :func:`distinct_readings`."""
    return runner.read_appended(
        spark,
        f"{output}/readings",
        f"obs_date date, {uniform_schema(rules.features, 'double')}",
    )


def rejection_counts(
    feed: DataFrame,
    output: str,
    rules: ZFilterRules = ZFILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintains counts of ``inverted``, ``incomplete`` and ``sound`` (valid) messages per sender and sent date."""
    validated = select(
        zfilter.validate_rows(feed, rules),
        ["message_id", "sender", "status"],
        {"sent_date": "date(sent_at)"},
    )
    count_exprs = {
        status: f"count_if(status = '{status}')"
        for status in ("inverted", "incomplete", "sound")
    }
    deduplicated = runner.deduplicate(validated, ["message_id"])
    totals = aggregate(
        deduplicated, ["sent_date", "sender"], {"messages": "count(*)", **count_exprs}
    )
    writer = runner.snapshot_writer(totals, f"{output}/counts")
    return runner.start_with_large_state(feed.sparkSession, writer, output, interval)


def read_rejection_counts(spark: SparkSession, output: str) -> DataFrame:
    """Reads the latest snapshot written by :func:`rejection_counts`."""
    counts_schema = uniform_schema(
        ("messages", "inverted", "incomplete", "sound"), "bigint"
    )
    return runner.read_latest_snapshot(
        spark, f"{output}/counts", f"sent_date date, sender string, {counts_schema}"
    )


def aggregate_daily_regimes(scored: DataFrame) -> DataFrame:
    """Computes the number of distinct ``messages`` and their ``mean_distance`` per observation date and cluster."""
    deduplicated = runner.deduplicate(
        select(scored, ["message_id", "obs_date", "cluster", "distance"]),
        ["message_id"],
    )
    return aggregate(
        deduplicated,
        ["obs_date", "cluster"],
        {"messages": "count(*)", "mean_distance": "avg(distance)"},
    )


def score_dated_messages(
    feed: DataFrame, model: RegimeModel, rules: ZFilterRules = ZFILTER
) -> DataFrame:
    """Returns messages that have an ``obs_date`` and pass the five-sigma rules, with ``cluster`` and ``distance``."""
    scored = assign_nearest(
        zfilter.kept_rows(feed.where("obs_date IS NOT NULL"), model.scales, rules),
        model.centers,
    )
    time_columns = existing_columns(feed, ["sent_at", "arrived_at"])
    return select(
        scored,
        ["message_id", *time_columns, "obs_date", "cluster"],
        {"distance": "sqrt(squared_distance)"},
    )


def regime_counts(
    feed: DataFrame,
    model: RegimeModel,
    output: str,
    rules: ZFilterRules = ZFILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintains :func:`aggregate_daily_regimes` over the feed, updating earlier days when late readings arrive."""
    totals = aggregate_daily_regimes(score_dated_messages(feed, model, rules))
    writer = runner.snapshot_writer(totals, f"{output}/counts")
    return runner.start_with_large_state(feed.sparkSession, writer, output, interval)


def read_regime_counts(spark: SparkSession, output: str) -> DataFrame:
    """Reads the latest snapshot written by :func:`regime_counts`."""
    return runner.read_latest_snapshot(spark, f"{output}/counts", DAILY_REGIMES_SCHEMA)


def latest_readings(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    layout: upsert.PartitionLayout | None = None,
) -> StreamingQuery:
    """Upserts each batch into the table read by ``plans.upsert.read_current_readings``. The query is stateless."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with runner.cached(batch):
            upsert.upsert_readings(batch, output, f"batch-{batch_id}", layout)

    return runner.start(
        upsert.feed_readings(feed).writeStream.foreachBatch(upsert_batch),
        output,
        interval,
    )
