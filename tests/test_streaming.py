"""Tests that streaming jobs match their batch counterparts across micro-batches, restarts and batch replay.

All messages and files are synthetic.
"""

import json
import os
import random
from dataclasses import astuple
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from climasift import storage
from climasift.cli import main
from climasift.operators.centers import Centers
from climasift.operators.cleaning import replace_sentinels
from climasift.plans import clip, regimes, upsert, zfilter
from climasift.presets import FEATURES
from climasift.queries import inputs
from climasift.sources import model_files
from climasift.streaming import centers, closed_days, feed, ingest, runner
from tests import helpers, made_up_tables
from tests.compare import assert_same_table
from tests.helpers import read_csv_folder, rows, write_files
from tests.made_up_tables import HEADER, write_table

VALID_READING = (10.0, 20.0, 500.0, 20.0, 10.0, 1.0, 3.0, 0.6)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit, simulating a crash after the output write so the batch is replayed."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def model(spark, odd_dir):
    return inputs.regime_model(spark, odd_dir)


@pytest.fixture
def model_options(spark, model, tmp_path):
    model_files.write_centers_json(spark, model.centers, f"{tmp_path}/centers.json")
    model_files.write_stats_csv(spark, model.scales, str(tmp_path))
    return ["--centers", f"{tmp_path}/centers.json", "--stats", str(tmp_path)]


@pytest.fixture
def stream(spark, tmp_path):
    """Run a command after each input batch, simulate a crash after the second, and return the output directory."""

    def run(command, batches, write_batch, *options):
        for batch_index, batch in enumerate(batches):
            write_batch(tmp_path / "in", batch_index, batch)
            # Backdate the input, since copied files often keep an old modification time.
            for path in (tmp_path / "in").rglob("*") if batch_index == 2 else ():
                os.utime(path, (1e9, 1e9))
            main([command, str(tmp_path / "in"), str(tmp_path / "out"), *options])
            if batch_index == 1:
                delete_last_commit(tmp_path / "out")
        return str(tmp_path / "out")

    return run


def make_table_writer(table_name):
    return lambda folder, batch_index, batch: write_table(
        folder / f"{batch_index}.parquet", table_name, batch
    )


def as_files(folder, _, files):
    write_files(folder, files)


@pytest.fixture
def stream_feed(stream):
    messages = made_up_tables.make_edge_case_rows()["observation_feed"]
    batches = [messages[offset::3] for offset in range(3)]
    return lambda command, *options: stream(
        command, batches, make_table_writer("observation_feed"), *options
    )


@pytest.fixture
def messages(spark, odd_dir):
    return inputs.feed(spark, odd_dir).dropDuplicates(["message_id"])


def test_each_message_is_scored_or_quarantined_exactly_once(
    spark, stream_feed, model_options, messages, model
):
    output_dir = stream_feed("stream-regimes", "--kind", "scores", *model_options)
    result_df = feed.read_scores(spark, output_dir)
    assert rows(result_df) == rows(
        regimes.label_messages(messages, model), *result_df.columns
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine")
    expected_df = messages.join(quarantined_df, "message_id", "left_semi")
    assert_same_table(
        quarantined_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )
    assert set(rows(quarantined_df, "status")) == {
        ("inverted",),
        ("incomplete",),
        ("outlier",),
    }


def test_each_reading_is_appended_exactly_once(spark, stream_feed, messages, tmp_path):
    output_dir = stream_feed("stream-feed", "--kind", "distinct")
    # Simulate an uncommitted orphan file left by a failed task.
    committed_file = max(
        (tmp_path / "out" / "readings").glob("*.parquet"), key=os.path.getsize
    )
    committed_file.with_name("orphan.parquet").write_bytes(committed_file.read_bytes())
    result_df = feed.read_distinct_readings(spark, output_dir)
    assert rows(result_df) == rows(
        replace_sentinels(messages, FEATURES, [-9999])
        .select(*result_df.columns)
        .distinct()
    )
    assert "RocksDB" in (tmp_path / "out" / "_checkpoint" / "offsets" / "0").read_text()
    assert [spark.conf.get(key, None) for key in runner.LARGE_STATE_SETTINGS] == [
        None,
        None,
    ]


def test_repeated_readings_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    write_table(
        tmp_path / "in" / "a.parquet",
        "observation_feed",
        [(1, datetime(2023, 1, 1), None, None, *VALID_READING)] * 30_000,
    )
    query = feed.distinct_readings(
        runner.read_table_stream(spark, f"{tmp_path}/in", "observation_feed"),
        f"{tmp_path}/out",
    )
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )
    assert feed.read_distinct_readings(spark, f"{tmp_path}/out").count() == 1


def test_rejection_counts(spark, stream_feed, messages):
    result_df = feed.read_rejection_counts(
        spark, stream_feed("stream-feed", "--kind", "rejections")
    )
    grouped = (
        zfilter.validate_rows(messages)
        .selectExpr("date(sent_at) AS day", "sender", "status")
        .groupBy("day", "sender")
    )
    expected_df = (
        grouped.pivot("status", ["inverted", "incomplete", "sound"]).count().fillna(0)
    )
    assert rows(result_df.drop("messages")) == rows(expected_df)
    assert result_df.where("messages != inverted + incomplete + sound").count() == 0


def test_regime_counts(spark, stream_feed, model_options, messages, model):
    result_df = feed.read_regime_counts(
        spark, stream_feed("stream-regimes", "--kind", "counts", *model_options)
    )
    scored_df = regimes.label_messages(messages, model).where(
        "status = 'scored' AND obs_date IS NOT NULL"
    )
    assert_same_table(
        result_df.toArrow(), feed.aggregate_daily_regimes(scored_df).toArrow()
    )


def test_latest_readings(spark, stream_feed, messages):
    result_df = upsert.read_current_readings(
        spark, stream_feed("stream-feed", "--kind", "latest")
    )
    keyed_df = replace_sentinels(messages, FEATURES, [-9999]).dropna(
        subset=list(upsert.KEY)
    )
    latest_ids = {
        tuple(key): message_id
        for _, message_id, *key in rows(keyed_df, "sent_at", "message_id", *upsert.KEY)
    }
    assert rows(result_df, *upsert.KEY, "origin_id") == sorted(
        (*key, message_id) for key, message_id in latest_ids.items()
    )


def test_day_is_published_once_and_late_messages_are_diverted(
    spark, stream, model_options, tmp_path
):
    def make_message(message_id, sent_day, obs_day):
        return (
            message_id,
            datetime(2023, 1, sent_day),
            "relay",
            date(2023, 1, obs_day),
            *VALID_READING,
        )

    batches = [
        [make_message(1, 1, 1), make_message(2, 8, 1), make_message(3, 2, 20)],
        [make_message(1, 1, 1), make_message(4, 9, 9), make_message(5, 9, 1)],
        [make_message(6, 2, 1), make_message(7, 3, 2)],
        [make_message(8, 30, 29)],
    ]
    output_dir = stream(
        "stream-regimes",
        batches,
        make_table_writer("observation_feed"),
        "--kind",
        "closed-days",
        *model_options,
    )
    assert rows(
        closed_days.read_ledger(spark, output_dir).selectExpr(
            "status", "day(obs_date)", "messages"
        )
    ) == [
        ("diverted", 1, 2),
        ("diverted", 20, 1),
        ("open", 29, 1),
        ("published", 1, 2),
        ("published", 2, 1),
        ("published", 9, 1),
    ]
    diverted_df = spark.read.parquet(f"{output_dir}/diverted")
    assert rows(diverted_df, "message_id", "reason") == [
        (3, "early"),
        (5, "late"),
        (6, "late"),
    ]
    state = json.loads((tmp_path / "out" / "_state" / "0000000003.json").read_text())
    assert state == {
        "closed_through": "2023-01-22",
        "open_batches": {"3": "2023-01-29"},
    }


def test_clock_skew_and_late_duplicates_do_not_affect_closed_days(
    spark, stream, model_options
):
    def make_message(message_id, sent_ymd, obs_ymd=None):
        return (
            message_id,
            datetime(*sent_ymd),
            "relay",
            date(*(obs_ymd or sent_ymd)),
            *VALID_READING,
        )

    batches = [
        [make_message(1, (2099, 1, 1))],
        [make_message(2, (2023, 1, 1)), make_message(3, (2099, 1, 1), (2023, 1, 1))],
        [make_message(4, (2024, 6, 1))],
        [
            make_message(5, (2023, 1, 2)),
            make_message(6, (2023, 1, 12)),
            make_message(7, (2099, 1, 2)),
        ],
        # After a real gap in the feed, many messages confirm the jump in send time.
        [
            make_message(2, (2023, 1, 1)),
            *(make_message(message_id, (2023, 6, 1)) for message_id in range(100, 200)),
        ],
    ]
    output_dir = stream(
        "stream-regimes",
        batches,
        make_table_writer("observation_feed"),
        "--kind",
        "closed-days",
        *model_options,
    )
    totals_df = (
        closed_days.read_ledger(spark, output_dir).groupBy("status").sum("messages")
    )
    assert rows(totals_df) == [("diverted", 4), ("open", 100), ("published", 3)]
    reasons = rows(spark.read.parquet(f"{output_dir}/diverted"), "message_id", "reason")
    assert reasons == [
        (1, "ahead"),
        (2, "late"),
        (3, "late"),
        (4, "ahead"),
        (7, "ahead"),
    ]


@pytest.fixture
def start(spark, tmp_path):
    initial_centers = Centers.numbered(FEATURES, [[-1] * 8, [1] * 8, [99] * 8])
    model_files.write_centers_json(spark, initial_centers, f"{tmp_path}/start.json")
    return initial_centers


def test_cluster_means_from_text_points(spark, stream, start, tmp_path):
    points = np.random.default_rng(0).normal(size=(90, 8))
    contents = [
        "header\n\n1,2\n" + "".join(",".join(map(str, point)) + "\n" for point in chunk)
        for chunk in np.split(points, 3)
    ]
    batches = [
        {f"{batch_index}.csv": content} for batch_index, content in enumerate(contents)
    ]
    result_df = centers.read_means(
        spark,
        stream(
            "stream-means", batches, as_files, "--centers", f"{tmp_path}/start.json"
        ),
        start,
    )
    assert helpers.collect_matrix(result_df) == pytest.approx(
        helpers.means(points, start.vectors)[:2]
    )
    assert sum(row["count"] for row in result_df.collect()) == 90


def test_online_centers_equal_running_means_of_assigned_points(
    spark, stream, start, tmp_path
):
    point_batches = np.split(
        np.random.default_rng(0).normal(size=(120, 8)).astype(np.float32).astype(float),
        4,
    )
    input_batches = [
        [(0, *point) for point in batch.tolist()] + [(0, *[None] * 8)]
        for batch in point_batches
    ] + [[]]
    output_dir = stream(
        "stream-kmeans",
        input_batches,
        make_table_writer("feature_points"),
        "--centers",
        f"{tmp_path}/start.json",
    )

    expected, points_by_cluster = start.vectors, [[], [], []]
    for batch in point_batches:
        for point, cluster in zip(
            batch, helpers.nearest(batch, expected)[0], strict=True
        ):
            points_by_cluster[cluster].append(point)
        expected = np.array(
            [
                np.mean(points, axis=0) if points else center
                for points, center in zip(points_by_cluster, expected, strict=True)
            ]
        )
    result = centers.read_online_model(spark, output_dir, start)
    assert result.centers.vectors == pytest.approx(expected)
    assert result.counts.tolist() == [len(points) for points in points_by_cluster]


def test_streaming_ingest_matches_batch_clip_job(spark, tmp_path, configure):
    def make_csv(num_rows, delimiter=",", percent=False):
        lines = [
            HEADER,
            *(made_up_tables.make_reading(rng, percent) for _ in range(num_rows)),
        ]
        return "".join(delimiter.join(map(str, line)) + "\n" for line in lines)

    rng = random.Random(0)
    configure("spark.sql.files.maxPartitionBytes", 4000)
    batches = [
        {"junk.csv": make_csv(3) + make_csv(3), "sub/deep.csv": make_csv(3)},
        {"big.csv": make_csv(400), "notes.txt": make_csv(3)},
        {"_percent.csv": make_csv(30, ";", percent=True), "zero.csv": ""},
    ]
    output_dir = str(tmp_path / "out")
    for batch_index, files in enumerate(batches):
        main(["stream-csv", write_files(tmp_path / "in", files), output_dir])
        if batch_index == 1:
            # Simulate a crash just before this batch is committed.
            (tmp_path / "out" / "_moments" / "0000000001.json").unlink()
    expected = clip.run_clip_job(spark, str(tmp_path / "in"), str(tmp_path / "batch"))
    actual_stats = ingest.read_stats(spark, output_dir)
    assert [astuple(actual_stats[name]) for name in FEATURES] == [
        pytest.approx(astuple(expected.stats[name])) for name in FEATURES
    ]
    cleaned_df = spark.read.parquet(f"{output_dir}/cleaned").drop("batch")
    assert rows(cleaned_df) == rows(spark.read.parquet(f"{tmp_path}/batch/cleaned"))
    stream_report, batch_report = (
        read_csv_folder(tmp_path / name / "file_report") for name in ("out", "batch")
    )
    assert sorted(stream_report, key=str) == sorted(batch_report, key=str)
    assert sorted(row["status"] for row in stream_report) == [
        "empty",
        "junk",
        "loaded",
        "loaded",
    ]


def test_long_running_ingest_does_not_leak_scratch_files(spark, tmp_path):
    def list_scratch_files():
        return set(
            Path(storage.get_shared_folder(spark).removeprefix("file:")).rglob("part-*")
        )

    initial_files = list_scratch_files()
    content = f"{','.join(HEADER)}\n{','.join(map(str, VALID_READING))}\n"
    query = ingest.ingest_csv(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        files_per_batch=1,
        interval="1 second",
    )
    try:
        Path(
            write_files(tmp_path / "draft", {f"{i}.csv": content for i in range(10)})
        ).rename(tmp_path / "in")
        while not (tmp_path / "out" / "_moments" / "0000000009.json").exists():
            assert not query.awaitTermination(1)
    finally:
        query.stop()
    assert ingest.read_stats(spark, f"{tmp_path}/out")["wind"].count == 10
    assert list_scratch_files() <= initial_files


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream_df = runner.read_table_stream(
        spark, str(tmp_path / "in"), "observation_feed"
    )
    query = feed.rejection_counts(
        stream_df, str(tmp_path / "out"), interval="100 milliseconds"
    )
    try:
        assert feed.read_rejection_counts(spark, str(tmp_path / "out")).count() == 0
        for message_id in (1, 2):
            write_table(
                tmp_path / "draft.parquet",
                "observation_feed",
                [(message_id, datetime(2023, 1, 1), "relay", None, *VALID_READING)],
            )
            (tmp_path / "draft.parquet").rename(
                tmp_path / "in" / f"{message_id}.parquet"
            )
            query.processAllAvailable()
            assert rows(
                feed.read_rejection_counts(spark, str(tmp_path / "out")), "sound"
            ) == [(message_id,)]
    finally:
        query.stop()
