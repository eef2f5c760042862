"""Profile a landing directory before cleaning, so that malformed files can be repaired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from climasift.presets import FEATURES
from climasift.sources import inspection
from climasift.sources.delimited import CsvFiles
from climasift.sources.sinks import write_csv, write_parquet


def run_inspection_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
) -> None:
    """Recursively profile the CSV files in a directory.

    Writes ``dialects``, ``header_names``, ``schema_check`` and ``inferred_types`` as CSV, and the
    malformed lines to ``quarantine`` as Parquet.
    """
    files = CsvFiles.from_folder(spark, input_dir)
    write_csv(inspection.detect_file_dialects(files), f"{output_dir}/dialects")
    write_csv(inspection.header_names(files), f"{output_dir}/header_names")
    write_csv(inspection.schema_check(files, features), f"{output_dir}/schema_check")
    write_csv(inspection.inferred_types(files), f"{output_dir}/inferred_types")
    write_parquet(inspection.bad_lines(files, features), f"{output_dir}/quarantine")
