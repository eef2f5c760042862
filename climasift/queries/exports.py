"""Round-trip queries that write a table or model to shared storage and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import create_local_dataframe, select, uniform_schema
from climasift.operators import lloyd, statistics
from climasift.operators.columns import union_by_name
from climasift.plans import clip, daily_stats, upsert, zfilter
from climasift.presets import FEATURES
from climasift.queries import inputs
from climasift.sources import model_files, sinks
from climasift.sources.tables import SCHEMAS, scan_csv, scan_parquet
from climasift.storage import create_scratch_folder


def clip_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive's cleaned float32 features as compact Parquet."""
    path = f"{create_scratch_folder(spark, 'clip-export')}/cleaned"
    clip.write_features(
        clip.clean_clip(inputs.archive(spark, data_dir), "source_file"),
        path,
        ["row_id"],
    )
    return scan_parquet(spark, f"{path}/*.parquet")


def zfilter_export_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive's z-scores as CSV, partitioned by source file."""
    output_dir = create_scratch_folder(spark, "zfilter-export")
    result = zfilter.clean_zfilter(inputs.archive(spark, data_dir))
    zfilter.write_outputs(
        result, output_dir, "source_file", order=["row_id"], keep=["row_id"]
    )
    schema = f"row_id bigint, {uniform_schema(FEATURES, 'float')}"
    reloaded_df = sinks.scan_csv_by_source(
        spark, f"{output_dir}/{zfilter.ZSCORES_FOLDER}", "source_file", schema
    )
    return select(reloaded_df, ["row_id", "source_file", *FEATURES])


def archive_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw archive as CSV, including free-text remarks."""
    path = f"{create_scratch_folder(spark, 'archive-csv')}/observations"
    sinks.write_csv(inputs.archive(spark, data_dir), path)
    return scan_csv(spark, path, SCHEMAS["observations"], multiline=True)


def points_as_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete feature points as Snappy Parquet with a row limit per file."""
    return sinks.write_parquet(
        inputs.points(spark, data_dir),
        f"{create_scratch_folder(spark, 'points')}/points",
    )


def feed_as_csv_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed's readings as CSV, partitioned by sender. Messages with no sender get their own partition."""
    path = f"{create_scratch_folder(spark, 'feed-csv')}/messages"
    messages_df = select(
        inputs.feed(spark, data_dir), ["sender", "message_id", "obs_date", *FEATURES]
    ).distinct()
    sinks.write_csv_by_source(messages_df, path, "sender", ["message_id"])
    return sinks.scan_csv_by_source(
        spark,
        path,
        "sender",
        f"message_id bigint, obs_date date, {uniform_schema(FEATURES, 'double')}",
    )


def point_stats_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature points' statistics as a single JSON object."""
    path = f"{create_scratch_folder(spark, 'stats')}/{clip.STATS_FILE}"
    model_files.write_stats_json(
        spark, statistics.feature_stats(inputs.points(spark, data_dir), FEATURES), path
    )
    return statistics.stats_to_df(spark, model_files.read_stats_json(spark, path))


def point_stats_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature points' means and standard deviations as two CSV files."""
    folder = create_scratch_folder(spark, "stats")
    model_files.write_stats_csv(
        spark,
        statistics.feature_stats(inputs.points(spark, data_dir), FEATURES),
        folder,
    )
    rows = [
        (name, scale.mean, scale.std)
        for name, scale in model_files.read_stats_csv(spark, folder).items()
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["saved_scales"])


def _recompute_centers(spark: SparkSession, data_dir: str) -> lloyd.ClusterSummary:
    with inputs.point_set(spark, data_dir) as points:
        return lloyd.kmeans_final_summary(points, inputs.saved_model(spark, data_dir))


def _round_trip_json_array(
    spark: SparkSession, summary: lloyd.ClusterSummary, folder: str
) -> DataFrame:
    model_files.write_centers_json(spark, summary.centers, f"{folder}/centers.json")
    return model_files.read_centers_json(spark, f"{folder}/centers.json", FEATURES)


def _round_trip_json_lines(
    spark: SparkSession, summary: lloyd.ClusterSummary, folder: str
) -> DataFrame:
    model_files.write_centers_jsonl(spark, summary, f"{folder}/centers.jsonl")
    return model_files.read_centers_jsonl(spark, f"{folder}/centers.jsonl", FEATURES)


def _round_trip_tsv(
    spark: SparkSession, summary: lloyd.ClusterSummary, folder: str
) -> DataFrame:
    model_files.write_centers_text(spark, summary.centers, f"{folder}/centers.txt")
    return model_files.read_centers_text(spark, f"{folder}/centers.txt", FEATURES)


def centers_as_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current model's recomputed centroids as a single JSON array."""
    return _round_trip_json_array(
        spark,
        _recompute_centers(spark, data_dir),
        create_scratch_folder(spark, "centers"),
    )


def centers_as_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current model's recomputed centroids and counts as JSON Lines."""
    return _round_trip_json_lines(
        spark,
        _recompute_centers(spark, data_dir),
        create_scratch_folder(spark, "centers"),
    )


def centers_as_tab_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current model's recomputed centroids as tab-separated text."""
    return _round_trip_tsv(
        spark,
        _recompute_centers(spark, data_dir),
        create_scratch_folder(spark, "centers"),
    )


def centers_publish_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the current model's recomputed centroids through all three formats. The results must match."""
    summary = _recompute_centers(spark, data_dir)
    folder = create_scratch_folder(spark, "centers")
    formats = {
        "json_array": _round_trip_json_array,
        "json_lines": _round_trip_json_lines,
        "tab_text": _round_trip_tsv,
    }
    return union_by_name(
        round_trip(spark, summary, folder).selectExpr(f"'{name}' AS file_format", "*")
        for name, round_trip in formats.items()
    )


def observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive and then the feed, and return the latest reading per site and day."""
    folder = create_scratch_folder(spark, "readings")
    upsert.upsert_readings(
        upsert.archive_readings(inputs.archive(spark, data_dir)), folder, "archive"
    )
    upsert.upsert_readings(
        upsert.feed_readings(inputs.feed(spark, data_dir)), folder, "feed"
    )
    return upsert.read_current_readings(spark, folder)


def running_stats_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's cumulative statistics as of each day from stored daily summaries."""
    folder = create_scratch_folder(spark, "daily-stats")
    daily_stats.write_daily_summaries(inputs.feed(spark, data_dir), folder)
    return daily_stats.running_stats(spark, folder)
