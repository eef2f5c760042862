"""Publishes each day's regime counts exactly once, keeping state bounded on an unbounded feed.

A message's *event time* is ``arrived_at`` if the feed has that column, otherwise ``sent_at``. A day closes
once an accepted message's event time exceeds it by more than the allowed lateness. Its counts are then
appended to ``published`` and never updated. A message goes to ``diverted`` if it is ``late`` (past the
allowed lateness or for a closed day), ``early`` (for a day that had not yet begun) or ``ahead`` (its event
time is implausibly far ahead). Diverted messages never advance the watermark.

Spark's built-in watermark would silently drop such messages, so the job tracks its own. Its state consists
only of that watermark (the last closed date) and the IDs of the batches that still contain open days.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from climasift.frames import aggregate, aggregate_row, select, with_columns
from climasift.functions import sql
from climasift.functions.sql import literal
from climasift.operators.columns import union_by_name
from climasift.plans.regimes import RegimeModel
from climasift.presets import ZFILTER, ZFilterRules
from climasift.sources.journal import Journal
from climasift.sources.sinks import write_parquet
from climasift.streaming import runner
from climasift.streaming.feed import (
    DAILY_REGIMES_SCHEMA,
    aggregate_daily_regimes,
    score_dated_messages,
)

ALLOWED_LATENESS_DAYS = 7

# A site east of Greenwich can report a day that has not yet begun in UTC.
_MAX_DAYS_AHEAD = 1
# A single message can advance event time by at most _MAX_GAP_DAYS. A larger gap requires a batch of
# at least _QUORUM messages, which advances event time to the batch median.
_MAX_GAP_DAYS = 30
_QUORUM = 100
_MESSAGE_SCHEMA = "message_id bigint, obs_date date, cluster int, distance double"


@dataclass(frozen=True)
class _State:
    closed_through: date = date.min
    last_day_of_batch: dict[int, date] = field(default_factory=dict)

    @classmethod
    def load(
        cls, spark: SparkSession, output: str, before: int | None = None
    ) -> _State:
        entry = _journal(spark, output).latest(before)
        if entry is None:
            return cls()
        last_days = {
            int(batch): date.fromisoformat(day)
            for batch, day in entry[1]["open_batches"].items()
        }
        return cls(date.fromisoformat(entry[1]["closed_through"]), last_days)

    def save(self, spark: SparkSession, output: str, batch_id: int) -> None:
        open_batches = {
            batch: day.isoformat()
            for batch, day in self.last_day_of_batch.items()
            if day > self.closed_through
        }
        record = {
            "closed_through": self.closed_through.isoformat(),
            "open_batches": open_batches,
        }
        _journal(spark, output).write(batch_id, record)

    def accepted(self, spark: SparkSession, output: str) -> DataFrame:
        folders = (
            runner.batch_folder(f"{output}/accepted", batch)
            for batch in self.last_day_of_batch
        )
        return spark.read.schema(_MESSAGE_SCHEMA).parquet(*folders)


def _journal(spark: SparkSession, output: str) -> Journal:
    return Journal(spark, f"{output}/_state")


def closed_day_regimes(
    feed: DataFrame,
    model: RegimeModel,
    output: str,
    allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
    rules: ZFilterRules = ZFILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Starts the job. It writes ``published``, ``diverted`` (with a ``reason``) and ``accepted`` under ``output``."""

    def process_and_publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        old_state = _State.load(spark, output, batch_id)
        with runner.cached(batch):
            new_state = _process_batch(
                batch, batch_id, old_state, output, allowed_lateness_days
            )
        is_newly_closed = f"obs_date > {literal(old_state.closed_through)} AND obs_date <= {literal(new_state.closed_through)}"
        if new_state.closed_through > old_state.closed_through:
            counts = aggregate_daily_regimes(
                new_state.accepted(spark, output).where(is_newly_closed)
            )
            write_parquet(counts, runner.batch_folder(f"{output}/published", batch_id))
        new_state.save(spark, output, batch_id)

    return runner.start(
        score_dated_messages(feed, model, rules).writeStream.foreachBatch(
            process_and_publish
        ),
        output,
        interval,
    )


def _process_batch(
    batch: DataFrame,
    batch_id: int,
    state: _State,
    output: str,
    allowed_lateness_days: int,
) -> _State:
    """Routes a batch's messages to ``accepted`` or ``diverted`` and returns the state with the updated watermark."""
    event_date = (
        "date(arrived_at)" if "arrived_at" in batch.columns else "date(sent_at)"
    )
    delay = f"datediff({event_date}, obs_date)"
    watermark_lag = timedelta(allowed_lateness_days + 1)
    reasons = {
        "late": f"{delay} > {allowed_lateness_days} OR obs_date <= {literal(state.closed_through)}",
        "early": f"{delay} < -{_MAX_DAYS_AHEAD}",
    }
    events = select(
        batch.where(f"NOT {sql.any_of(reasons.values())}"),
        ["message_id"],
        {"day": event_date},
    )
    max_event_date = _advance_event_time(
        (
            None
            if state.closed_through == date.min
            else state.closed_through + watermark_lag
        ),
        events,
    )
    reasons["ahead"] = (
        f"{event_date} > {literal(max_event_date)}" if max_event_date else "true"
    )
    classified = with_columns(batch, {"reason": sql.first_label(reasons)})
    write_parquet(
        classified.where("reason IS NULL").drop("reason"),
        runner.batch_folder(f"{output}/accepted", batch_id),
    )
    write_parquet(
        classified.where("reason IS NOT NULL"),
        runner.batch_folder(f"{output}/diverted", batch_id),
    )

    last_day = aggregate_row(
        classified.where("reason IS NULL"), {"day": "max(obs_date)"}
    ).day
    closed_through = (
        max_event_date - watermark_lag if max_event_date else state.closed_through
    )
    return _State(
        closed_through,
        state.last_day_of_batch | ({batch_id: last_day} if last_day else {}),
    )


def _advance_event_time(max_event_date: date | None, events: DataFrame) -> date | None:
    """Returns the latest plausible event ``day``, ignoring future dates and outliers that follow a long gap."""
    tomorrow = datetime.now(UTC).date() + timedelta(_MAX_DAYS_AHEAD)
    candidates = events.where(
        f"day BETWEEN {literal(max_event_date or date(1900, 1, 1))} AND {literal(tomorrow)}"
    )
    daily_counts = sorted(
        aggregate(
            candidates, ["day"], {"messages": "count(DISTINCT message_id)"}
        ).collect()
    )
    cumulative_counts = list(accumulate(count for _, count in daily_counts))
    if daily_counts and (max_event_date is None or cumulative_counts[-1] >= _QUORUM):
        max_event_date = daily_counts[
            bisect_left(cumulative_counts, cumulative_counts[-1] / 2)
        ].day
    for day, _ in daily_counts:
        if max_event_date < day <= max_event_date + timedelta(_MAX_GAP_DAYS):
            max_event_date = day
    return max_event_date


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Reads the final counts for closed days."""
    return runner.read_appended(spark, f"{output}/published", DAILY_REGIMES_SCHEMA)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Returns daily counts of all processed messages by ``status``: ``published``, ``open`` or ``diverted``.

    Each message is counted once. A late duplicate is stored in ``diverted``, but only the accepted original counts.
    """
    state = _State.load(spark, output)
    accepted, diverted = (
        runner.read_appended(spark, f"{output}/{table}", _MESSAGE_SCHEMA)
        for table in ("accepted", "diverted")
    )
    tables = {
        "published": read_published(spark, output),
        "open": aggregate_daily_regimes(
            state.accepted(spark, output).where(
                f"obs_date > {literal(state.closed_through)}"
            )
        ),
        "diverted": aggregate_daily_regimes(diverted.subtract(accepted)),
    }
    return union_by_name(
        counts.selectExpr(f"'{status}' AS status", "*")
        for status, counts in tables.items()
    )
