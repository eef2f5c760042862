"""Shared helpers for reading corpus tables, materializing results and joining them back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climasift.frames import select
from climasift.operators.lookup import Lookup
from climasift.session import default_settings
from climasift.sources.tables import table_path
from climasift.storage import create_scratch_folder, scratch_scope

# A word is a run of characters other than ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_MATERIALIZE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the result is in shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss."""
    return materialize_result(df.sparkSession, lambda: df, label)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Like :func:`materialize`, but for a multi-step computation whose intermediate tables are then cleaned up."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope(spark), default_settings(spark, _MATERIALIZE_SETTINGS):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def materialize_lookup(df: DataFrame, key: str, weight: str) -> Lookup:
    """Materialize a table with one row per key and collect its statistics, for joins on potentially skewed keys."""
    return Lookup.of_stored(materialize(df, key), key, weight)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that avoids collisions by being longer than any existing one."""
    return "_" * (max(map(len, df.columns)) + 1)


def _document_key(prefix: str = "") -> dict[str, str]:
    return {
        "doc_key": f"coalesce(bigint({prefix}doc_id), {2**63 - 1})",
        "text_key": f"xxhash64({prefix}text)",
    }


DOCUMENT_KEY = tuple(_document_key())


def select_with_key(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` and the computed ``columns`` for each document.

    The key is never null: a null ``doc_id`` maps to the largest possible id. Rows that share an id are
    distinguished and ordered by a hash of their text.
    """
    return select(documents, [], _document_key() | columns)


def join_on_document_key(
    documents: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``attributes`` to the documents on ``DOCUMENT_KEY``, overwriting document columns of the same name."""
    joined, columns = _join_attributes(documents, attributes, how)
    return joined.selectExpr(*columns)


def join_one_per_key(documents: DataFrame, attributes: DataFrame) -> DataFrame:
    """Like :func:`join_on_document_key`, but keep exactly one matching document for each row of ``attributes``."""
    joined, columns = _join_attributes(documents, attributes, "inner")
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(f'_facts.{name}' for name in DOCUMENT_KEY)} ORDER BY true)"
    ranked = joined.selectExpr(
        f"struct({', '.join(columns)}) AS document", f"{rank_expr} AS place"
    )
    return ranked.where("place = 1").select("document.*")


def _join_attributes(
    documents: DataFrame, attributes: DataFrame, how: str
) -> tuple[DataFrame, list[str]]:
    value_columns = [name for name in attributes.columns if name not in DOCUMENT_KEY]
    condition = " AND ".join(
        f"{expr} = _facts.{name}" for name, expr in _document_key("_documents.").items()
    )
    joined = (
        documents.drop(*value_columns)
        .alias("_documents")
        .join(attributes.alias("_facts"), F.expr(condition), how)
    )
    return joined, ["_documents.*", *(f"_facts.{name}" for name in value_columns)]
