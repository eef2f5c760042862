"""Queries over raw landing text files, stored in the data directory as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import select
from climasift.functions import naming
from climasift.presets import ALL_MISSING_CODES, FEATURES
from climasift.sources import inspection
from climasift.sources.delimited import CsvFiles, scan_csv_tolerant
from climasift.sources.points import audit_point_lines, parse_points
from climasift.sources.sinks import write_parquet
from climasift.sources.tables import load_table
from climasift.storage import create_scratch_folder


def _load_csv_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_lines(load_table(spark, data_dir, "csv_lines"))


def csv_file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's byte order mark, delimiter, column count and data line count."""
    return inspection.detect_file_dialects(_load_csv_files(spark, data_dir))


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct header name with its normalized form under each naming rule."""
    return inspection.header_names(_load_csv_files(spark, data_dir))


def csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's header contains the eight features required for training."""
    return inspection.schema_check(_load_csv_files(spark, data_dir), FEATURES)


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to reveal numeric columns that would load as strings."""
    return inspection.inferred_types(_load_csv_files(spark, data_dir))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines to a quarantine table so their files can be repaired, and return the table."""
    malformed_df = inspection.bad_lines(_load_csv_files(spark, data_dir), FEATURES)
    return write_parquet(
        malformed_df, f"{create_scratch_folder(spark, 'bad-lines')}/quarantine"
    )


def parsed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line with its file's delimiter and return its features and parse errors."""
    return (
        _load_csv_files(spark, data_dir).parse(FEATURES, naming.SNAKE).drop("line_text")
    )


def tolerantly_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of the CSV files accepted by the tolerant loader, including files in subdirectories."""
    return scan_csv_tolerant(
        _load_csv_files(spark, data_dir), FEATURES, ALL_MISSING_CODES
    ).rows()


def parsed_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse comma-separated points from the numeric text files, keeping the file path and line number."""
    return select(
        parse_points(load_table(spark, data_dir, "point_lines"), FEATURES),
        ["file_path", "line_no", *FEATURES],
    )


def point_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that the trainer skips in each numeric text file, by reason."""
    return audit_point_lines(load_table(spark, data_dir, "point_lines"), FEATURES)
