"""Command-line interface with one subcommand per job. Run ``python -m climasift --help``."""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from climasift.operators import kmeans
from climasift.operators.centers import Centers
from climasift.operators.lloyd import LloydSettings
from climasift.operators.sampling import SEED
from climasift.plans import (
    clip,
    daily_stats,
    flows,
    holdout,
    impute,
    landing,
    regimes,
    reload,
    report,
    training,
    tree_load,
    upsert,
    zfilter,
)
from climasift.presets import FEATURES, IMPUTE, ZFILTER
from climasift.session import session_builder
from climasift.sources import model_files
from climasift.sources.sinks import write_report_csv
from climasift.sources.tables import SCHEMAS
from climasift.streaming import centers, closed_days, feed, ingest, runner

Job = Callable[[SparkSession, Namespace], None]

_PIPELINES = {
    "zfilter-lloyd": flows.zfilter_to_lloyd,
    "clip-report": flows.clip_to_report,
    "impute-clusters": flows.impute_to_clusters,
}
_FEED_STREAMS = {
    "distinct": feed.distinct_readings,
    "rejections": feed.rejection_counts,
    "latest": feed.latest_readings,
}
_REGIME_STREAMS = {
    "scores": feed.score_feed,
    "counts": feed.regime_counts,
    "closed-days": closed_days.closed_day_regimes,
}


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Report the dialects, headers, column types and malformed lines of CSV files in a directory tree."""
    landing.run_inspection_job(spark, args.input, args.output)


def _load_tree(spark: SparkSession, args: Namespace) -> None:
    """Load the valid CSV files in a directory tree into Parquet and report the status of every file."""
    tree_load.run_tree_load_job(spark, args.input, args.output)


def _clean_impute(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate, mean-impute, trim and scale CSV files that share a header."""
    rules = replace(IMPUTE, rank_error=args.rank_error)
    impute.run_impute_job(
        spark, args.input, args.output, rules, args.schema, args.multiline
    )


def _clean_clip(spark: SparkSession, args: Namespace) -> None:
    """Convert a directory of mixed CSV files to cleaned and z-scored Parquet, skipping invalid files."""
    clip.run_clip_job(spark, args.input, args.output)


def _clean_zfilter(spark: SparkSession, args: Namespace) -> None:
    """Convert a directory tree of CSV files to z-scored CSV, dropping out-of-range readings and outliers."""
    zfilter.run_zfilter_job(
        spark, args.input, args.output, replace(ZFILTER, z_limit=args.z_limit)
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Select k by silhouette score for Parquet features and write the report tables."""
    settings = replace(
        kmeans.FIT_SETTINGS,
        max_iterations=args.max_iterations,
        tolerance=args.tolerance,
    )
    report.run_report_job(
        spark,
        args.input,
        args.output,
        args.features,
        args.ks,
        args.key,
        args.seed,
        settings,
    )


def _quick_centers(spark: SparkSession, args: Namespace) -> None:
    """Fit cluster centers on a sample of Parquet features and save them as JSON."""
    report.run_quick_centers_job(
        spark,
        args.input,
        args.output,
        args.features,
        args.k,
        args.fraction,
        args.key,
        args.seed,
    )


def _train_text(spark: SparkSession, args: Namespace) -> None:
    """Train k-means on numeric text files, initialized from the first points or a random sample of them."""
    settings = LloydSettings(args.max_iterations, args.tolerance, args.on_empty)
    training.run_text_training_job(
        spark,
        args.input,
        args.output,
        k=args.k,
        settings=settings,
        separator=args.separator,
        features=args.features,
        draw_among=args.draw_among,
        seed=args.seed,
        resumable=args.resumable,
    )


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Clean and cluster a Parquet archive in a single pipeline."""
    _PIPELINES[args.kind](_read(spark, args.input, "observations"), args.output)


def _run_file_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Clean a directory tree of CSV files into z-scored CSV and cluster the output."""
    flows.zfilter_files_to_lloyd(spark, args.input, args.output, args.k)


def _evaluate_holdout(spark: SparkSession, args: Namespace) -> None:
    """Train a regime model on the earlier years of a Parquet archive and evaluate it on the later years."""
    fit_df = holdout.run_holdout_job(
        _read(spark, args.input, "observations"), args.output, args.test_from, args.k
    )
    write_report_csv(fit_df.orderBy("period", "cluster"), f"{args.output}/fit")


def _score(spark: SparkSession, args: Namespace) -> None:
    """Label a Parquet archive with the regimes of a saved model."""
    regimes.run_scoring_job(
        _read(spark, args.input, "observations"),
        _load_regime_model(spark, args),
        args.output,
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert archive rows or feed messages into the table of current readings."""
    to_readings = (
        upsert.archive_readings
        if args.table == "observations"
        else upsert.feed_readings
    )
    layout_options = {
        name: value
        for name in ("days", "site_buckets")
        if (value := getattr(args, name))
    }
    layout = upsert.PartitionLayout(**layout_options) if layout_options else None
    upsert.upsert_readings(
        to_readings(_read(spark, args.input, args.table)),
        args.output,
        args.delivery,
        layout,
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a cleaned table from the new and changed files of a Parquet archive."""
    reload.load_changed_files(_read(spark, args.input, "observations"), args.output)


def _daily_stats(spark: SparkSession, args: Namespace) -> None:
    """Write daily feature summaries from complete days of feed messages."""
    daily_stats.write_daily_summaries(
        _read(spark, args.input, "observation_feed"), args.output
    )


def _stream_csv(spark: SparkSession, args: Namespace) -> None:
    """Clean CSV files as they land in a directory."""
    ingest.ingest_csv(
        spark, args.input, args.output, interval=args.interval
    ).awaitTermination()


def _stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream feed messages from a directory into deduplicated readings, rejection counts or latest readings."""
    messages = runner.read_table_stream(spark, args.input, "observation_feed")
    _FEED_STREAMS[args.kind](
        messages, args.output, interval=args.interval
    ).awaitTermination()


def _stream_regimes(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of feed messages and write per-message labels, running counts or closed-day results."""
    messages = runner.read_table_stream(spark, args.input, args.table)
    model = _load_regime_model(spark, args)
    _REGIME_STREAMS[args.kind](
        messages, model, args.output, interval=args.interval
    ).awaitTermination()


def _stream_means(spark: SparkSession, args: Namespace) -> None:
    """Maintain the running means and sizes of a model's clusters over a stream of numeric text."""
    lines = runner.read_text_stream(spark, args.input)
    centers.stream_cluster_means(
        lines, _load_centers(spark, args), args.output, interval=args.interval
    ).awaitTermination()


def _stream_kmeans(spark: SparkSession, args: Namespace) -> None:
    """Update a model's centers with online k-means over a stream of Parquet feature points."""
    points = runner.read_table_stream(spark, args.input, "feature_points")
    centers.online_kmeans(
        points, _load_centers(spark, args), args.output, args.interval
    ).awaitTermination()


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _load_centers(spark: SparkSession, args: Namespace) -> Centers:
    read_centers = (
        model_files.read_centers_jsonl
        if args.centers.endswith(".jsonl")
        else model_files.read_centers_json
    )
    return Centers.from_frame(read_centers(spark, args.centers, FEATURES), FEATURES)


def _load_regime_model(spark: SparkSession, args: Namespace) -> regimes.RegimeModel:
    read_stats = (
        model_files.read_stats_json
        if args.stats.endswith(".json")
        else model_files.read_stats_csv
    )
    return regimes.RegimeModel(
        read_stats(spark, args.stats), _load_centers(spark, args)
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler function."""
    parser = ArgumentParser(
        prog="climasift", description="Clean and cluster weather observations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Job) -> ArgumentParser:
        formatter = argparse.ArgumentDefaultsHelpFormatter
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, formatter_class=formatter
        )
        subparser.add_argument("input", help="input path")
        subparser.add_argument("output", help="output folder")
        subparser.set_defaults(job=job)
        return subparser

    _add_cleaning_commands(add_command)
    _add_training_commands(add_command)
    _add_table_commands(add_command)
    _add_streaming_commands(add_command)
    return parser


def _add_cleaning_commands(add_command: Callable[[str, Job], ArgumentParser]) -> None:
    add_command("inspect", _inspect)
    add_command("load-tree", _load_tree)
    subparser = add_command("clean-impute", _clean_impute)
    subparser.add_argument(
        "--schema", help="column names and types, to save the inference pass"
    )
    subparser.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    subparser.add_argument(
        "--rank-error",
        type=float,
        help="trim by approximate percentiles with this error",
    )
    add_command("clean-clip", _clean_clip)
    subparser = add_command("clean-zfilter", _clean_zfilter)
    subparser.add_argument(
        "--z-limit", type=float, default=ZFILTER.z_limit, help="largest z-score to keep"
    )


def _add_training_commands(add_command: Callable[[str, Job], ArgumentParser]) -> None:
    report_cmd = add_command("report", _report)
    quick_cmd = add_command("quick-centers", _quick_centers)
    text_cmd = add_command("train-text", _train_text)
    for subparser in (report_cmd, quick_cmd, text_cmd):
        subparser.add_argument(
            "--features", nargs="+", default=FEATURES, help="names of the features"
        )
        subparser.add_argument(
            "--seed", type=int, default=SEED, help="seed of all random draws"
        )
    for subparser in (report_cmd, quick_cmd):
        subparser.add_argument(
            "--key", help="unique column to sample by, instead of file and position"
        )
    for subparser, settings in (
        (report_cmd, kmeans.FIT_SETTINGS),
        (text_cmd, training.STRICT_SETTINGS),
    ):
        subparser.add_argument(
            "--max-iterations",
            type=int,
            default=settings.max_iterations,
            help="iteration limit",
        )
        subparser.add_argument(
            "--tolerance",
            type=float,
            default=settings.tolerance,
            help="largest move that ends training",
        )
    report_cmd.add_argument(
        "--ks",
        nargs="+",
        type=int,
        default=kmeans.SWEEP_KS,
        help="numbers of clusters to try",
    )
    quick_cmd.add_argument(
        "--k", type=int, default=report.QUICK_K, help="number of clusters"
    )
    quick_cmd.add_argument(
        "--fraction",
        type=float,
        default=report.QUICK_FRACTION,
        help="share of the points to train on",
    )
    text_cmd.add_argument(
        "--k", type=int, default=training.DEFAULT_K, help="number of clusters"
    )
    text_cmd.add_argument(
        "--separator",
        default=",",
        help="regular expression between the values of a line",
    )
    text_cmd.add_argument(
        "--draw-among",
        type=int,
        help="start from random points among this many leading ones",
    )
    text_cmd.add_argument(
        "--on-empty",
        choices=("error", "keep"),
        default="error",
        help="what a center without points does",
    )
    text_cmd.add_argument(
        "--resumable",
        action="store_true",
        help="save every iteration, and go on from a saved one",
    )


def _add_table_commands(add_command: Callable[[str, Job], ArgumentParser]) -> None:
    add_command("flow", _run_pipeline).add_argument(
        "--kind", choices=_PIPELINES, required=True
    )
    file_flow_cmd = add_command("file-flow", _run_file_pipeline)
    holdout_cmd = add_command("holdout", _evaluate_holdout)
    for subparser in (file_flow_cmd, holdout_cmd):
        subparser.add_argument(
            "--k", type=int, default=training.DEFAULT_K, help="number of clusters"
        )
    holdout_cmd.add_argument(
        "--test-from",
        type=date.fromisoformat,
        default=holdout.TEST_FROM,
        help="first unseen day",
    )
    _add_model_options(add_command("score", _score))
    subparser = add_command("upsert", _upsert)
    subparser.add_argument(
        "--table",
        choices=("observations", "observation_feed"),
        required=True,
        help="the input's layout",
    )
    subparser.add_argument(
        "--delivery",
        required=True,
        help="name under which readings without a key are set aside",
    )
    subparser.add_argument("--days", type=int, help="days per partition of a new table")
    subparser.add_argument("--site-buckets", type=int, help="partitions per period")
    add_command("reload", _reload)
    add_command("daily-stats", _daily_stats)


def _add_streaming_commands(add_command: Callable[[str, Job], ArgumentParser]) -> None:
    def add_stream_command(name: str, job: Job) -> ArgumentParser:
        subparser = add_command(name, job)
        subparser.add_argument(
            "--interval",
            help='keep running, with a batch every "1 minute" or so; else end when caught up',
        )
        return subparser

    add_stream_command("stream-csv", _stream_csv)
    add_stream_command("stream-feed", _stream_feed).add_argument(
        "--kind", choices=_FEED_STREAMS, required=True
    )
    regimes_cmd = add_stream_command("stream-regimes", _stream_regimes)
    regimes_cmd.add_argument("--kind", choices=_REGIME_STREAMS, required=True)
    regimes_cmd.add_argument(
        "--table",
        choices=("observation_feed", "feed_arrivals"),
        default="observation_feed",
        help="the input's layout",
    )
    _add_model_options(regimes_cmd)
    _add_model_options(
        add_stream_command("stream-means", _stream_means), with_stats=False
    )
    _add_model_options(
        add_stream_command("stream-kmeans", _stream_kmeans), with_stats=False
    )


def _add_model_options(parser: ArgumentParser, with_stats: bool = True) -> None:
    parser.add_argument(
        "--centers", required=True, help="a trainer's .json or .jsonl file of centers"
    )
    if with_stats:
        parser.add_argument(
            "--stats",
            required=True,
            help="a feature_stats.json file, or a folder that holds _stats",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("climasift").setLevel(logging.INFO)
    args.job(
        SparkSession.getActiveSession() or session_builder("climasift").getOrCreate(),
        args,
    )
