"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Every stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the input columns, including extra ones, and empty input produces empty output.
Texts are processed in full regardless of length. Each stage documents how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import map_columns
from climasift.llm import mixing
from climasift.llm.decontamination import drop_contaminated
from climasift.llm.quality import drop_low_quality
from climasift.llm.queries import WEIGHT_CYCLE, quality_model
from climasift.llm.simhash import drop_near_duplicates
from climasift.llm.substring_dedup import strip_repeated_windows
from climasift.llm.tables import read_table, materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Null text is scored as empty; duplicates get the same result."""
    return drop_low_quality(docs, quality_model(spark, docs, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep a single row, with the lowest ID, per near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in documents with lower IDs, and drop documents that lose all their words."""
    return _update_char_counts(strip_repeated_windows(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``. Null counts as a source; texts with no words are dropped."""
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, WEIGHT_CYCLE))
    return _update_char_counts(mixing.mix_documents(docs, plan))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, data_dir), name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return map_columns(
        docs, ["n_chars"], lambda column: f"coalesce(bigint(length(text)), {column})"
    )
