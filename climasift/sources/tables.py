"""Readers for typed tables: the weather tables in a data folder, Parquet globs and CSV files with a shared header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import aggregate, uniform_schema, with_columns
from climasift.functions import text
from climasift.presets import FEATURES
from climasift.sources.lines import with_first_lines

_DOUBLES = uniform_schema(FEATURES, "double")
_LINES = "file_path string, line_no bigint, line_text string"
_MESSAGE = f"message_id bigint, sent_at timestamp_ntz, sender string, obs_date date, {_DOUBLES}"

SCHEMAS = {
    "observations": f"row_id bigint, source_file string, obs_date date, {_DOUBLES}, solar double, remark string",
    "observation_feed": _MESSAGE,
    "feed_arrivals": f"arrival_id bigint, arrived_at timestamp_ntz, {_MESSAGE}",
    "csv_lines": _LINES,
    "feature_points": f"point_id bigint, {uniform_schema(FEATURES, 'float')}",
    "point_lines": _LINES,
    "saved_centers": f"model_name string, cluster_no bigint, {_DOUBLES}",
    "saved_scales": "feature string, mean double, std double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Spark reads an unquoted empty field as its ``nullValue``. Using a sentinel that never occurs in text
# makes such a field null while a quoted "" remains an empty string.
_NULL_MARKER = "\uffff"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet`` with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Returns the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def scan_parquet(
    spark: SparkSession, pattern: str, row_key: str | None = None
) -> DataFrame:
    """Reads the Parquet files that match a glob pattern.

    If ``row_key`` is given, adds a column of that name with a hash of the file path and row index. This
    gives files without an ID column a sampling key that is independent of the input splits.
    """
    df = spark.read.parquet(pattern)
    if row_key is None:
        return df
    return df.selectExpr(
        "*", f"xxhash64(_metadata.file_path, _metadata.row_index) AS `{row_key}`"
    )


def scan_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> DataFrame:
    """Reads RFC 4180 CSV files that share one header into typed columns.

    Without a ``schema``, types are inferred, which requires an extra scan. Parsing is strict: a
    mismatched header or a record with the wrong field count is an error. Use ``sources.delimited`` for
    mixed-schema or malformed files. ``multiline`` allows line breaks in quoted fields, but limits
    parallelism to one task per file.
    """

    def read_csv(**options: object) -> DataFrame:
        # Disable column pruning so that the parser detects records with extra fields.
        reader = spark.read.options(
            header=True, escape='"', nullValue=_NULL_MARKER, columnPruning=False
        )
        return reader.csv(path, multiLine=multiline, mode="FAILFAST", **options)

    if schema is not None:
        return read_csv(schema=schema, enforceSchema=False)
    # Spark renames unnamed and duplicate columns, so it cannot validate headers that contain them.
    _validate_headers_match(spark, path)
    return read_csv(inferSchema=True)


def _validate_headers_match(spark: SparkSession, path: str) -> None:
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    fields = text.split_fields("lower(first_line)", "','")
    headers = with_first_lines(files).where(
        "first_line IS NOT NULL OR starts_with_mark IS NULL"
    )
    distinct_headers = aggregate(
        with_columns(headers, {"fields": fields}),
        ["fields"],
        {"example": "min(file_path)"},
    ).take(2)
    if len(distinct_headers) > 1:
        raise ValueError(
            "The headers differ: "
            + " but ".join(
                f"{row.example} has {row.fields}" for row in distinct_headers
            )
        )
