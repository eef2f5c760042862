"""Incrementally maintain the feed's feature statistics from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import max_row_per_key, map_columns, select, with_columns
from climasift.functions.sql import literal
from climasift.operators import statistics
from climasift.plans import zfilter
from climasift.presets import ZFILTER, ZFilterRules
from climasift.sources.snapshots import SnapshotTable

_KEY_COLUMNS = ("sent_date", "feature")


def write_daily_summaries(
    messages_df: DataFrame, folder: str, rules: ZFilterRules = ZFILTER
) -> None:
    """Upsert a summary for each sent date in ``messages_df``.

    The input must contain complete days, since existing summaries for those days are overwritten.
    Messages are deduplicated, and only valid ones contribute to the statistics.
    """
    deduped_df = select(
        messages_df, ["message_id", *rules.features], {"sent_date": "date(sent_at)"}
    ).distinct()
    validated_df = zfilter.to_model_units(
        zfilter.validate_rows(deduped_df, rules), rules
    )
    # Keep invalid messages as nulls so that a day with no valid messages still overwrites its summary.
    masked_df = map_columns(
        validated_df, rules.features, "IF(status = 'sound', {}, NULL)".format
    )

    table = _table(messages_df.sparkSession, folder)
    daily_df = with_columns(
        statistics.summarize(masked_df, rules.features, ["sent_date"]),
        {"load_no": str(table.version + 1)},
    )
    if table.exists:
        stat_columns = [
            name for name in daily_df.columns if name not in (*_KEY_COLUMNS, "load_no")
        ]
        daily_df = max_row_per_key(
            daily_df.unionByName(table.read()), _KEY_COLUMNS, ["load_no", *stat_columns]
        )
    table.replace(daily_df)


def running_stats(
    spark: SparkSession, folder: str, rules: ZFilterRules = ZFILTER
) -> DataFrame:
    """Return cumulative per-feature statistics as of each day that has valid messages."""
    cumulative_df = statistics.cumulative_stats(
        _table(spark, folder).read().where("count > 0"), "sent_date"
    )
    return with_columns(
        cumulative_df, {"std": f"greatest(std, {literal(rules.std_floor)})"}
    )


def _table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/daily_summaries")
