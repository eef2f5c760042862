"""Test that incremental loads are idempotent, order-independent and safe to interrupt."""

from dataclasses import replace

import pytest

from climasift.cli import main
from climasift.operators.lookup import BROADCAST_LIMIT_SETTING
from climasift.plans import clip, daily_stats, reload, upsert
from climasift.presets import CLIP, FEATURES
from climasift.queries import exports_sql, inputs
from climasift.sources.journal import Journal
from climasift.sources.tables import table_path
from tests.compare import assert_matches_sql
from tests.helpers import rows


def crash_before_commit(monkeypatch, action):
    """Run an action and inject a failure after it writes its data but before it commits."""

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "write", fail_commit)
        action()


def test_upsert_is_order_independent_idempotent_and_atomic(
    spark, odd_dir, tmp_path, monkeypatch
):
    table_dir = str(tmp_path)
    feed_df = upsert.feed_readings(inputs.feed(spark, odd_dir))
    upsert.upsert_readings(feed_df.where("month(sent_at) > 1"), table_dir, "newer")
    rows_before = rows(upsert.read_current_readings(spark, table_dir))
    crash_before_commit(
        monkeypatch, lambda: upsert.upsert_readings(feed_df, table_dir, "feed")
    )
    assert rows(upsert.read_current_readings(spark, table_dir)) == rows_before

    for table in ("observation_feed", "observations", "observation_feed"):
        main(
            [
                "upsert",
                table_path(odd_dir, table),
                table_dir,
                "--table",
                table,
                "--delivery",
                table,
            ]
        )
    assert_matches_sql(
        upsert.read_current_readings(spark, table_dir),
        exports_sql.OBSERVATION_UPSERT,
        odd_dir,
    )
    null_key_df = spark.read.parquet(f"{table_dir}/unkeyed/delivery=observation_feed")
    assert (
        null_key_df.count()
        == feed_df.count() - feed_df.dropna(subset=list(upsert.KEY)).count()
        > 0
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "small_file_bytes"), [(2**20, 2**20), (0, 0)]
)
def test_single_row_upsert_rewrites_one_partition_and_reads_without_shuffle(
    spark, odd_dir, tmp_path, configure, monkeypatch, broadcast_limit, small_file_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    monkeypatch.setattr(upsert, "_SMALL_FILE_BYTES", small_file_bytes)
    table_dir = str(tmp_path)
    feed_df = upsert.feed_readings(inputs.feed(spark, odd_dir))
    correction = (
        feed_df.where("year(obs_date) = 2022")
        .dropna(subset=list(upsert.KEY))
        .orderBy("sent_at")
        .tail(1)[0]
    )
    archive_df = upsert.archive_readings(inputs.archive(spark, odd_dir))
    upsert.upsert_readings(
        archive_df, table_dir, "archive", upsert.PartitionLayout(days=7, site_buckets=3)
    )
    upsert.upsert_readings(
        feed_df.where(f"origin_id != {correction.origin_id}"), table_dir, "large"
    )
    files_before = set(upsert.read_current_readings(spark, table_dir).inputFiles())

    upsert.upsert_readings(
        feed_df.where(f"origin_id = {correction.origin_id}"), table_dir, "small"
    )
    current_df = upsert.read_current_readings(spark, table_dir)
    assert (
        len(
            {
                file.split("/")[-2]
                for file in files_before ^ set(current_df.inputFiles())
            }
        )
        == 1
    )
    assert "Exchange" not in current_df._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(current_df, exports_sql.OBSERVATION_UPSERT, odd_dir)


@pytest.mark.parametrize(
    ("readings", "days", "site_buckets"),
    [(0, 32, 1), (4, 32, 1), (40, 10, 1), (400, 1, 1), (4004, 1, 11)],
)
def test_partition_layout_narrows_to_daily_then_buckets_by_site_as_volume_grows(
    spark, readings, days, site_buckets
):
    four_day_df = spark.range(readings).selectExpr(
        "date_add(DATE '2022-01-01', int(id % 4)) AS obs_date"
    )
    assert upsert.PartitionLayout.suited_to(
        four_day_df, partition_rows=100
    ) == upsert.PartitionLayout(days, site_buckets)


def test_incremental_reload_matches_full_refresh(spark, odd_dir, tmp_path, monkeypatch):
    table_dir = str(tmp_path)
    archive_df = inputs.archive(spark, odd_dir)
    reload.load_changed_files(archive_df.where("year(obs_date) < 2022"), table_dir)
    rows_before = rows(reload.read_cleaned_table(spark, table_dir), "row_id")
    crash_before_commit(
        monkeypatch, lambda: reload.load_changed_files(archive_df, table_dir)
    )
    assert rows(reload.read_cleaned_table(spark, table_dir), "row_id") == rows_before

    actions = dict(rows(reload.load_changed_files(archive_df, table_dir)))
    assert [actions[name] for name in ("hot.csv", "turns.csv", "lone.csv")] == [
        "unchanged",
        "replaced",
        "added",
    ]
    expected = rows(clip.clean_clip(archive_df, "source_file"), "row_id", *FEATURES)
    assert (
        rows(reload.read_cleaned_table(spark, table_dir), "row_id", *FEATURES)
        == expected
    )

    paths_before = sorted(tmp_path.rglob("*"))
    main(["reload", table_path(odd_dir, "observations"), table_dir])
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_reload_reprocesses_only_modified_files(spark, odd_dir, tmp_path):
    table_dir = str(tmp_path)
    archive_df = inputs.archive(spark, odd_dir)
    reload.load_changed_files(archive_df, table_dir)
    unchanged_rows = rows(
        reload.read_cleaned_table(spark, table_dir).where("source_file != 'turns.csv'"),
        "row_id",
        "wind",
    )

    modified_df = archive_df.selectExpr(
        "* EXCEPT (wind)", "IF(source_file = 'turns.csv', NULL, wind) AS wind"
    )
    # Disable the log transform so that any reprocessed file would have different wind values.
    actions_df = reload.load_changed_files(
        modified_df.where("source_file != 'hot.csv'"),
        table_dir,
        replace(CLIP, log_columns=()),
    )
    assert rows(actions_df.where("action != 'unchanged'")) == [
        ("turns.csv", "replaced")
    ]
    assert (
        rows(reload.read_cleaned_table(spark, table_dir), "row_id", "wind")
        == unchanged_rows
    )


def test_daily_loads_support_out_of_order_dates_and_reruns(spark, odd_dir, tmp_path):
    table_dir = str(tmp_path)
    feed_df = inputs.feed(spark, odd_dir)
    daily_stats.write_daily_summaries(feed_df.where("day(sent_at) > 10"), table_dir)
    daily_stats.write_daily_summaries(
        feed_df.where("day(sent_at) <= 10 AND message_id > 300"), table_dir
    )
    daily_stats.write_daily_summaries(feed_df.where("day(sent_at) <= 12"), table_dir)
    assert_matches_sql(
        daily_stats.running_stats(spark, table_dir),
        exports_sql.RUNNING_STATS_BY_DAY,
        odd_dir,
    )


def test_reloading_a_day_without_valid_messages_removes_its_stats(
    spark, odd_dir, tmp_path
):
    main(["daily-stats", table_path(odd_dir, "observation_feed"), str(tmp_path)])
    february_df = inputs.feed(spark, odd_dir).where("month(sent_at) = 2")
    daily_stats.write_daily_summaries(
        february_df.selectExpr("* EXCEPT (wind)", "-9999D AS wind"), str(tmp_path)
    )
    assert {
        row.sent_date.month
        for row in daily_stats.running_stats(spark, str(tmp_path)).collect()
    } == {1}
