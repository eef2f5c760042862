"""Z-score outlier filtering pipeline (five sigma by default).

Rows with inverted temperatures (min > max) or a missing feature are rejected. The rest are clipped
to their bounds, log-transformed where long-tailed and standardized. Rows with any absolute z-score
above the threshold are then dropped. The statistics include these outliers and are not refitted.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import (
    aggregate,
    create_local_dataframe,
    select,
    with_columns,
    with_columns_once,
)
from climasift.functions import naming, sql
from climasift.functions.sql import literal, quote
from climasift.operators import cleaning, columns, scaling, statistics
from climasift.operators.scaling import Scales
from climasift.presets import ZFILTER, ZFilterRules
from climasift.sources.delimited import CsvFiles, require_fully_read
from climasift.sources.lines import LINE_ORDER
from climasift.sources.model_files import STATS_FOLDER, write_stats_csv
from climasift.sources.sinks import write_csv_by_source
from climasift.storage import write_json_atomic

log = logging.getLogger(__name__)

ZSCORES_FOLDER = "zscores"


def validate_rows(df: DataFrame, rules: ZFilterRules = ZFILTER) -> DataFrame:
    """Replace sentinels with null and add a ``status``: the first match of ``inverted``, ``incomplete``, ``sound``."""
    min_col, max_col = map(quote, rules.ordered_pair)
    rejection_conditions = {
        "inverted": f"{min_col} > {max_col}",
        "incomplete": sql.any_of(f"{quote(name)} IS NULL" for name in rules.features),
    }
    nullified_df = cleaning.replace_sentinels(df, rules.features, rules.missing_codes)
    return with_columns(
        nullified_df, {"status": sql.first_label(rejection_conditions, "sound")}
    )


def to_model_units(df: DataFrame, rules: ZFilterRules = ZFILTER) -> DataFrame:
    """Clip features to their bounds and apply log1p to the long-tailed ones."""
    return cleaning.log1p_columns(
        cleaning.clip_bounds(df, rules.bounds), rules.log_columns
    )


def select_valid_rows(df: DataFrame, rules: ZFilterRules = ZFILTER) -> DataFrame:
    """Return rows that pass :func:`validate_rows`, in model units. Temperatures are compared before clipping."""
    complete_df = cleaning.drop_incomplete(df, rules.features, rules.missing_codes)
    return to_model_units(
        cleaning.filter_ordered_pair(complete_df, *rules.ordered_pair), rules
    )


def classify_rows(
    df: DataFrame, scales: Scales, rules: ZFilterRules = ZFILTER, passed: str = "kept"
) -> DataFrame:
    """Standardize all rows and set ``status`` to ``inverted``, ``incomplete``, ``outlier`` or the ``passed`` label."""
    scaled_df = scaling.zscore(to_model_units(validate_rows(df, rules), rules), scales)
    status_expr = sql.first_label(
        {"outlier": cleaning.exceeds_limit(rules.features, rules.z_limit)}, passed
    )
    classified_df = with_columns_once(
        scaled_df, {"verdict": f"IF(status = 'sound', {status_expr}, status)"}
    )
    return classified_df.drop("status").withColumnRenamed("verdict", "status")


def kept_rows(
    df: DataFrame, scales: Scales, rules: ZFilterRules = ZFILTER
) -> DataFrame:
    """Return only the rows that pass every check in :func:`classify_rows`, as z-scores."""
    return cleaning.filter_zscore(
        scaling.zscore(select_valid_rows(df, rules), scales),
        rules.features,
        rules.z_limit,
    )


@dataclass(frozen=True)
class ZFilterResult:
    """A z-score filter fitted to ``raw``. Each derived DataFrame requires another scan of ``raw``."""

    raw: DataFrame
    stats: statistics.Stats
    rules: ZFilterRules

    @property
    def rows(self) -> DataFrame:
        """The retained rows, with features replaced by their z-scores."""
        return kept_rows(self.raw, self.stats, self.rules)

    def rejection_counts(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return ``raw_rows`` and counts by status per group. Rejected rows count toward the first rule they fail."""
        statuses = ("inverted", "incomplete", "outlier", "kept")
        counts = {
            f"{status}_rows": f"count_if(status = '{status}')" for status in statuses
        }
        return aggregate(
            classify_rows(self.raw, self.stats, self.rules),
            group_cols,
            {"raw_rows": "count(*)", **counts},
        )

    def outlier_values(self, keep: Sequence[str]) -> DataFrame:
        """Return one row per outlier value, with the ``keep`` columns, ``feature``, ``raw_value`` and ``z``."""
        feature_structs = sql.array(
            sql.struct(
                {
                    "feature": literal(name),
                    "raw_value": f"_raw.{quote(name)}",
                    "z": quote(name),
                }
            )
            for name in self.rules.features
        )
        with_raw_df = with_columns(
            self.raw, {"_raw": f"struct({sql.names(self.rules.features)})"}
        )
        outliers_df = classify_rows(with_raw_df, self.stats, self.rules).where(
            "status = 'outlier'"
        )
        is_outlier = cleaning.exceeds_limit(["z"], self.rules.z_limit)
        return outliers_df.selectExpr(
            *map(quote, keep), f"inline({feature_structs})"
        ).where(is_outlier)

    def stats_shift(self) -> DataFrame:
        """Compare each feature's fitted statistics with those after outlier removal, in the same units."""
        with_zscores_df = scaling.zscore(
            select_valid_rows(self.raw, self.rules), self.stats, prefix="_z_"
        )
        filtered_df = cleaning.filter_zscore(
            with_zscores_df, [f"_z_{name}" for name in self.stats], self.rules.z_limit
        )
        kept_stats = statistics.feature_stats(filtered_df, list(self.stats))
        rows = []
        for name, before in self.stats.items():
            after = (
                (kept_stats[name].count, kept_stats[name].mean, kept_stats[name].std)
                if kept_stats
                else (0, None, None)
            )
            rows.append((name, before.count, before.mean, before.std, *after))
        schema = (
            "feature string, count bigint, mean double, std double, "
            "kept_count bigint, kept_mean double, kept_std double"
        )
        return create_local_dataframe(self.raw.sparkSession, rows, schema)


def clean_zfilter(df: DataFrame, rules: ZFilterRules = ZFILTER) -> ZFilterResult:
    """Fit the z-score filter to ``df`` in a single pass."""
    stats = statistics.feature_stats(select_valid_rows(df, rules), rules.features)
    return ZFilterResult(df, statistics.with_std_floor(stats, rules.std_floor), rules)


def write_outputs(
    result: ZFilterResult,
    output_dir: str,
    source_col: str,
    order: Sequence[str] = (),
    keep: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> None:
    """Write float32 z-scores as CSV per source to ``<output_dir>/zscores``, and statistics to ``<output_dir>/_stats``.

    The ``keep`` columns are also written. For ``order`` and ``sizes``, see ``sources.sinks.write_csv_by_source``.
    """
    df = columns.cast_float32(result.rows, result.rules.features)
    write_csv_by_source(
        df,
        f"{output_dir}/{ZSCORES_FOLDER}",
        source_col,
        order,
        [*keep, *result.rules.features],
        sizes,
    )
    write_stats_csv(df.sparkSession, result.stats, output_dir)


def run_zfilter_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: ZFilterRules = ZFILTER,
    keep_order: bool = False,
) -> ZFilterResult | None:
    """Clean all comma-delimited CSV files under ``input_dir`` recursively. Raise an error if any is unreadable.

    ``output_dir`` can be used directly as input to the text trainer. Dropped rows and files skipped for
    using another delimiter are logged and counted in ``<output_dir>/_stats/run_report.json``. Setting
    ``keep_order`` preserves row order across a large file's output part files, which requires a shuffle.
    If no CSV files are found, the job logs a warning, writes nothing and returns None.
    """
    try:
        files = CsvFiles.from_folder(spark, input_dir)
    except FileNotFoundError as exc:
        log.warning("%s; nothing is written", exc)
        return None
    skipped_file_count = files.headers.table.where("delimiter != ','").count()
    parsed = files.without("delimiter != ','").load(
        rules.features, naming.SNAKE, ordered=keep_order
    )
    require_fully_read(parsed.files)
    sort_cols = LINE_ORDER[1:] if keep_order else ()
    # Rows with extra fields may have misaligned columns, so treat all their values as null.
    feature_exprs = {
        name: f"IF(is_long, NULL, {quote(name)})" for name in rules.features
    }
    result = clean_zfilter(
        select(parsed.lines, ["file_path", *sort_cols], feature_exprs), rules
    )
    write_outputs(
        result,
        output_dir,
        "file_path",
        sort_cols,
        sizes=parsed.files.select("file_path", "data_lines"),
    )

    counts = result.rejection_counts().collect()[0]
    report = {
        "csv_files": files.headers.keys,
        "files_with_other_delimiter": skipped_file_count,
        **counts.asDict(),
    }
    write_json_atomic(spark, f"{output_dir}/{STATS_FOLDER}/run_report.json", report)
    log.info(
        "Of %d CSV files, %d were left out for their delimiter",
        files.headers.keys,
        skipped_file_count,
    )
    log.info(
        "Of %d lines, cleaning removed %d (%d with inverted temperatures) and the z limit %d more",
        counts.raw_rows,
        counts.inverted_rows + counts.incomplete_rows,
        counts.inverted_rows,
        counts.outlier_rows,
    )
    return result
