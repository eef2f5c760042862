"""Cleaning pipeline that clips out-of-range values.

Replaces missing values with null, normalizes each file's humidity to a fraction, drops incomplete
rows, clips values to their physical range and log-transforms long-tailed features. Duplicates and
inverted temperatures are retained. The result is written both unscaled and as z-scores.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import aggregate, select
from climasift.operators import cleaning, columns, scaling, statistics, units
from climasift.operators.lookup import Lookup
from climasift.presets import CLIP, ClipRules
from climasift.sources.delimited import CsvFiles, scan_csv_tolerant
from climasift.sources.model_files import write_stats_json
from climasift.sources.sinks import write_csv, write_parquet
from climasift.storage import materialize

log = logging.getLogger(__name__)

STATS_FILE = "feature_stats.json"


def clean_clip(
    df: DataFrame,
    source: str,
    rules: ClipRules = CLIP,
    only: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Clean the feature columns of ``df``, passing other columns through unchanged.

    The ``source`` column identifies each row's file. A file's unit is inferred from all of its
    humidity values, including those in incomplete rows. Sentinels are treated as missing first;
    otherwise a -9999 in a file of percentages would be clamped to a valid 0. ``only`` is an
    optional DataFrame of sources to include.

    The result is cheap to recompute unless the per-file unit lookup is too large to broadcast.
    In that case, setting ``reused`` materializes the result so that the rows are shuffled only once.
    """
    humidity_df = cleaning.replace_sentinels(
        df, [rules.percent_column], rules.missing_codes
    )
    flags_df = units.detect_percent(humidity_df, rules.percent_column, source)
    percent_flags = Lookup.of(
        flags_df if only is None else flags_df.join(only, source, "left_semi"),
        source,
        "row_count",
    )
    complete_df = cleaning.drop_incomplete(df, rules.features, rules.missing_codes)
    rescaled_df = units.apply_percent_flags(
        complete_df, rules.percent_column, percent_flags
    )
    cleaned_df = cleaning.log1p_columns(
        cleaning.clip_bounds(rescaled_df, rules.bounds), rules.log_columns
    )
    return (
        materialize(cleaned_df, "cleaned")
        if reused and not percent_flags.is_small
        else cleaned_df
    )


def fit_and_save_stats(
    cleaned_df: DataFrame, output: str, rules: ClipRules = CLIP
) -> statistics.Stats:
    """Fits the features' statistics, with a zero deviation as 1, and writes ``<output>/feature_stats.json``."""
    stats = statistics.replace_zero_std(
        statistics.feature_stats(cleaned_df, rules.features)
    )
    write_stats_json(cleaned_df.sparkSession, stats, f"{output}/{STATS_FILE}")
    return stats


def write_features(
    df: DataFrame, path: str, keep: Sequence[str] = (), rules: ClipRules = CLIP
) -> DataFrame:
    """Write the ``keep`` columns and the features (cast to float32) to Parquet, and return the written table."""
    return write_parquet(
        columns.cast_float32(select(df, [*keep, *rules.features]), rules.features), path
    )


@dataclass(frozen=True)
class ClipResult:
    """The double-precision ``cleaned`` rows, their ``stats``, and the written ``zscores`` table."""

    cleaned: DataFrame
    stats: statistics.Stats
    zscores: DataFrame
    rules: ClipRules

    def side_by_side(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return each feature and its ``z_<feature>`` column in one DataFrame, cast to float32."""
        features = self.rules.features
        # An empty DataFrame has no statistics, so use identity scaling to preserve the output schema.
        scales = self.stats or dict.fromkeys(features, scaling.Scale(0.0, 1.0))
        all_features = [*features, *(f"z_{name}" for name in features)]
        return select(
            columns.cast_float32(
                scaling.zscore(self.cleaned, scales, prefix="z_"), all_features
            ),
            [*keep, *all_features],
        )


def write_outputs(
    cleaned_df: DataFrame,
    output: str,
    keep: Sequence[str] = (),
    rules: ClipRules = CLIP,
) -> ClipResult:
    """Write the feature statistics, ``<output>/cleaned`` and ``<output>/zscores``.

    The tables use separate directories so that a glob pattern does not mix scaled and unscaled data.
    """
    stats = fit_and_save_stats(cleaned_df, output, rules)
    write_features(cleaned_df, f"{output}/cleaned", keep, rules)
    zscores_df = write_features(
        scaling.zscore(cleaned_df, stats), f"{output}/zscores", keep, rules
    )
    return ClipResult(cleaned_df, stats, zscores_df, rules)


def load_files(files: CsvFiles, report_path: str, rules: ClipRules = CLIP) -> DataFrame:
    """Load and clean the valid files, and write every file's status as CSV to ``report_path``."""
    scan = scan_csv_tolerant(files, rules.features, rules.missing_codes)
    write_csv(scan.report, report_path)
    status_counts = aggregate(scan.report, ["status"], {"files": "count(*)"}).collect()
    log.info(
        "Files by status: %s; each is listed in %s",
        dict(sorted(status_counts)),
        report_path,
    )
    return clean_clip(
        scan.parsed, "file_path", rules, only=scan.loaded_files(), reused=True
    )


def run_clip_job(
    spark: SparkSession, input_folder: str, output: str, rules: ClipRules = CLIP
) -> ClipResult:
    """Clean the CSV files in ``input_folder`` (non-recursive), raising an error if there are none.

    Invalid files are skipped entirely and listed with the reason in ``<output>/file_report``.
    """
    files = CsvFiles.from_folder(spark, input_folder, recursive=False)
    return write_outputs(
        load_files(files, f"{output}/file_report", rules), output, ["file_path"], rules
    )
