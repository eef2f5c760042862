"""Writers for tables of any size. Reruns overwrite the previous output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from climasift.frames import aggregate, select, with_columns
from climasift.functions.sql import quote
from climasift.operators.lookup import Lookup
from climasift.session import default_settings, listing_settings
from climasift.sources.tables import scan_csv

MAX_ROWS_PER_FILE = 2_000_000
PART_ORDER = ("part_name", "split_start", "position")

_OUTPUT = "output"
_SOURCES = "_sources"
_MAX_STEM_CHARS = 80


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Writes RFC 4180 CSV with a header. All values round-trip through ``tables.scan_csv``."""
    _csv_writer(df).csv(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Writes a small model report, such as one row per cluster, to a single CSV file, preserving row order."""
    write_csv(df.coalesce(1), path)


def write_parquet(
    df: DataFrame, path: str, max_rows: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Writes Snappy Parquet with at most ``max_rows`` rows per file, and returns the written table."""
    df.write.mode("overwrite").option("maxRecordsPerFile", max_rows).parquet(
        path, compression="snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_by_source(
    df: DataFrame,
    path: str,
    source_column: str,
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    row_counts: DataFrame | None = None,
) -> None:
    """Writes CSV partitioned by source, with a header in each part file.

    ``columns`` defaults to all columns except ``source_column``. Partition folders are named from the source
    path's suffix and a hash of the full path, which keeps names short and unique at any depth. The manifest at
    ``<path>/_sources`` maps folders to sources.

    Rows read from files are already colocated and are written without a shuffle. With ``order_by``, they are
    range-partitioned and sorted first. This produces a small number of ordered part files per source while
    still splitting very large sources across tasks.

    Pass ``row_counts`` (each source and its approximate row count) to avoid an extra scan.
    """
    stem = f"regexp_replace(right({quote(source_column)}, {_MAX_STEM_CHARS}), '[^A-Za-z0-9._-]', '_')"
    partition_exprs = {
        _OUTPUT: f"coalesce({stem} || '-' || md5({quote(source_column)}), 'unnamed')"
    }
    output_df = with_columns(df, partition_exprs)
    if order_by:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sort_keys = [_OUTPUT, *map(quote, order_by)]
        output_df = output_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    _csv_writer(
        select(output_df, [*(columns or df.drop(source_column).columns), _OUTPUT])
    ).partitionBy(_OUTPUT).csv(path)
    counts = (
        aggregate(df, [source_column], {"_rows": "count(*)"})
        if row_counts is None
        else row_counts.toDF(source_column, "_rows")
    )
    write_parquet(
        select(
            counts,
            [],
            {**partition_exprs, "source": quote(source_column), "rows": "_rows"},
        ),
        f"{path}/{_SOURCES}",
    )


def scan_csv_by_source(
    spark: SparkSession,
    path: str,
    source_column: str,
    schema: str,
    ordered: bool = False,
) -> DataFrame:
    """Reads the output of :func:`write_csv_by_source`. ``schema`` excludes ``source_column``.

    If ``ordered``, adds the ``PART_ORDER`` columns. Sorting by them restores the write order within each source.
    """
    with default_settings(spark, listing_settings(spark)):
        df = scan_csv(spark, path, f"{schema}, {_OUTPUT} string")
    if ordered:
        order_exprs = (
            "_metadata.file_name",
            "_metadata.file_block_start",
            "monotonically_increasing_id()",
        )
        df = with_columns(df, dict(zip(PART_ORDER, order_exprs, strict=True)))
    manifest = spark.read.schema(
        f"{_OUTPUT} string, source string, rows bigint"
    ).parquet(f"{path}/{_SOURCES}/part-*")
    return (
        Lookup.of_stored(manifest, _OUTPUT, "rows")
        .join(df, {source_column: "source"})
        .drop(_OUTPUT)
    )
