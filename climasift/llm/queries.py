"""Queries that run each operator with its production settings on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import create_local_dataframe
from climasift.functions.sql import literal
from climasift.llm import mixing, quality, warc
from climasift.llm.boilerplate import extract_main_text
from climasift.llm.decontamination import flag_contaminated
from climasift.llm.neighbours import build_graph
from climasift.llm.rule_ensemble import RuleEnsemble
from climasift.llm.simhash import near_duplicate_groups
from climasift.llm.substring_dedup import remove_repeated_windows
from climasift.llm.suffix_dedup import remove_repeated_strings
from climasift.llm.tables import SPACE, read_table
from climasift.llm.url_filter import RULE_SCHEMA, filter_urls
from climasift.storage import create_scratch_folder

# Hold out a third of the documents from training to evaluate the quality model.
HOLDOUT_CONDITION = "coalesce(crc32(binary(string(doc_id))) % 3 = 1, false)"
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
WEIGHT_CYCLE = 3
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_graph(embeddings, NUM_NEIGHBOURS).search(
        embeddings.where(f"vec_id % {QUERY_STRIDE} = 0"), NUM_NEIGHBOURS
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = (
        f"trim(regexp_replace(coalesce(text, ''), {literal(f'{SPACE}+')}, ' '))"
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Train the quality model on the documents labelled in ``data_dir``, excluding the holdout set."""
    return quality.train_quality_model(
        documents,
        read_table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        documents.select("doc_id", "text"), quality_model(spark, documents, data_dir)
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, with revisit records for duplicates, then read and index the records."""
    manifest = warc.write_warc(
        read_table(spark, data_dir, "pages"), create_scratch_folder(spark, "archives")
    )
    return warc.index_archived_pages(warc.read_warc(manifest)).drop(
        "url", "path", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document, weighting sources 1, 2, 3, 1, ... in name order."""
    documents = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(documents, mixing.cyclic_weights(documents, WEIGHT_CYCLE))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark items."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rules matching its URL or its aliases."""
    return filter_urls(
        read_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings, returning byte and span counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_strings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
