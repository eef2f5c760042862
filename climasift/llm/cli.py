"""Command-line interface for the corpus operators. Run ``python -m climasift.llm --help``."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from climasift.llm import mixing, quality, simhash, warc
from climasift.llm.boilerplate import extract_main_text
from climasift.llm.decontamination import ContaminationSearch, drop_contaminated
from climasift.llm.neighbours import BEAM_WIDTH, build_graph
from climasift.llm.recall import estimate_recall
from climasift.llm.substring_dedup import strip_repeated_windows
from climasift.llm.suffix_dedup import remove_repeated_strings
from climasift.llm.url_filter import RULE_SCHEMA, filter_urls
from climasift.session import session_builder
from climasift.sources.tables import scan_csv

Job = Callable[[SparkSession, Namespace], DataFrame | None]


def _write_warc(spark: SparkSession, args: Namespace) -> None:
    """Store pages as WARC archives, with revisit records for copies."""
    warc.write_warc(spark.read.parquet(args.input), args.output)


def _read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read and verify the records of all WARC archives in a folder."""
    return warc.read_warc(warc.list_archives(spark, args.input))


def _filter_urls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Allow or block each page by its URL and its aliases."""
    redirects = spark.read.parquet(args.redirects) if args.redirects else None
    return filter_urls(
        spark.read.parquet(args.input),
        scan_csv(spark, args.rules, RULE_SCHEMA),
        redirects,
    )


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text of pages."""
    return extract_main_text(spark.read.parquet(args.input))


def _filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn quality rules from labels, print them, and keep the documents that they accept."""
    documents = spark.read.parquet(args.input)
    model = quality.train_quality_model(
        documents, spark.read.parquet(args.labels), args.max_rows
    )
    print(model)
    return quality.drop_low_quality(documents, model)


def _near_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(args.input), max_distance=args.max_distance
    )


def _window_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut out the 13-word sequences that earlier documents have."""
    return strip_repeated_windows(spark.read.parquet(args.input))


def _string_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's bytes without any 200-byte string that occurs twice."""
    return remove_repeated_strings(spark.read.parquet(args.input))


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark."""
    config = ContaminationSearch(error_rate=args.error_rate)
    return drop_contaminated(
        spark.read.parquet(args.input), spark.read.parquet(args.benchmark), config
    )


def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mix the sources of documents to target weights."""
    documents = spark.read.parquet(args.input)
    weights = scan_csv(spark, args.weights, "source string, weight double")
    return mixing.mix_documents(
        documents, mixing.plan_mix(documents, weights, args.share, args.max_epochs)
    )


def _find_neighbours(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the embeddings with the largest inner product for each query, and print the estimated recall."""
    embeddings = spark.read.parquet(args.input)
    queries = spark.read.parquet(args.queries)
    neighbours = build_graph(embeddings, args.k).search(queries, args.k, args.beam)
    print("Estimated recall:", estimate_recall(embeddings, queries, neighbours, args.k))
    return neighbours


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler function."""
    parser = ArgumentParser(
        prog="climasift.llm",
        description="Prepare training data for language models on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Job) -> ArgumentParser:
        formatter = ArgumentDefaultsHelpFormatter
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, formatter_class=formatter
        )
        subparser.add_argument("input", help="input path")
        subparser.add_argument("output", help="new output folder")
        subparser.set_defaults(job=job)
        return subparser

    add_command("write-warc", _write_warc)
    add_command("read-warc", _read_warc)
    subparser = add_command("filter-urls", _filter_urls)
    subparser.add_argument(
        "--rules", required=True, help="CSV with verdict, host and path"
    )
    subparser.add_argument("--redirects", help="Parquet with two columns of URLs")
    add_command("extract", _extract)
    subparser = add_command("filter-quality", _filter_quality)
    subparser.add_argument(
        "--labels", required=True, help="Parquet with doc_id and quality"
    )
    subparser.add_argument(
        "--max-rows",
        type=int,
        default=quality.MAX_TRAINING_ROWS,
        help="most labels to learn from",
    )
    subparser = add_command("near-dedup", _near_dedup)
    subparser.add_argument(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="most bits that may differ",
    )
    add_command("window-dedup", _window_dedup)
    add_command("string-dedup", _string_dedup)
    subparser = add_command("decontaminate", _decontaminate)
    subparser.add_argument(
        "--benchmark", required=True, help="Parquet with item_id and text"
    )
    subparser.add_argument(
        "--error-rate",
        type=float,
        default=ContaminationSearch.error_rate,
        help="edits allowed per character",
    )
    subparser = add_command("mix", _mix)
    subparser.add_argument(
        "--weights", required=True, help="CSV with source and weight"
    )
    subparser.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="size of the mix as a share of all words",
    )
    subparser.add_argument(
        "--max-epochs", type=int, default=3, help="most times that a source is repeated"
    )
    subparser = add_command("neighbours", _find_neighbours)
    subparser.add_argument(
        "--queries", required=True, help="Parquet with vec_id and embedding"
    )
    subparser.add_argument("--k", type=int, default=20, help="neighbours per query")
    subparser.add_argument(
        "--beam",
        type=int,
        default=BEAM_WIDTH,
        help="nodes that a query keeps; more give better recall",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and write its result, if any, as Parquet."""
    args = build_parser().parse_args(argv)
    result = args.job(
        SparkSession.getActiveSession()
        or session_builder("climasift.llm").getOrCreate(),
        args,
    )
    if result is not None:
        result.write.parquet(args.output)
