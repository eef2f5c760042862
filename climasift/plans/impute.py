"""Mean-imputation cleaning pipeline.

In order: replace missing-value sentinels with null, deduplicate readings, drop readings without a
consistent min/max temperature pair, impute nulls with the column mean, trim outliers from the
measures, and standardize the measures. Other columns pass through, and a step is skipped if its
column is missing from the input.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from climasift.frames import (
    aggregate_row,
    create_local_dataframe,
    existing_columns,
    uniform_schema,
)
from climasift.functions import naming, sql
from climasift.functions.sql import quote
from climasift.operators import (
    cleaning,
    columns,
    imputation,
    scaling,
    statistics,
    trimming,
)
from climasift.presets import IMPUTE, ImputeRules
from climasift.sources.sinks import write_csv, write_report_csv
from climasift.sources.tables import scan_csv
from climasift.storage import materialize, write_json_atomic

log = logging.getLogger(__name__)

_DUPLICATE_COUNT_COLUMN = "_copies"


@dataclass(frozen=True)
class ImputeResult:
    """Cleaning results for ``distinct``, the materialized, deduplicated input. Each step is fitted lazily."""

    rules: ImputeRules
    distinct: DataFrame

    @cached_property
    def fills(self) -> list[imputation.Fill]:
        """The column means used to impute nulls."""
        return imputation.fit_means(
            self._ordered, columns.numeric_columns(self._ordered, self._bookkeeping)
        )

    @cached_property
    def trims(self) -> list[trimming.TrimStep]:
        """The outlier bounds for each measure, in the order they are applied."""
        measures = existing_columns(self.distinct, self.rules.measures)
        return trimming.fit_trims(
            self._filled, measures, self.rules.trim_range, self.rules.rank_error
        )

    @property
    def trimmed(self) -> DataFrame:
        """The rows remaining after outlier trimming, before scaling."""
        return trimming.apply_trims(self._filled, self.trims)

    @cached_property
    def rows(self) -> DataFrame:
        """The cleaned rows with their midpoint temperature and a ``<measure>_scaled`` column per measure."""
        measures = [trim.column for trim in self.trims]
        midpoint_df = cleaning.add_midpoint(
            self.trimmed, *self.rules.ordered_pair, self.rules.midpoint_column
        )
        return scaling.add_scaled_columns(
            midpoint_df, measures, statistics.feature_stats(self.trimmed, measures)
        )

    @cached_property
    def profile(self) -> Row:
        """Counts from a single scan: ``raw_rows``, ``distinct_rows``, ``ordered_rows`` and per-column ``missing``."""
        min_column, max_column = self.rules.ordered_pair
        has_pair = len(existing_columns(self.distinct, (min_column, max_column))) == 2
        data_columns = [
            name for name in self.distinct.columns if name not in self._bookkeeping
        ]
        null_count_exprs = {
            name: f"coalesce(sum(IF({quote(name)} IS NULL, {_DUPLICATE_COUNT_COLUMN}, 0)), 0)"
            for name in data_columns
        }
        agg_exprs = {
            "raw_rows": f"coalesce(sum({_DUPLICATE_COUNT_COLUMN}), 0)",
            "distinct_rows": "count(*)",
            "ordered_rows": (
                f"count_if({quote(min_column)} <= {quote(max_column)})"
                if has_pair
                else "count(*)"
            ),
            "missing": sql.struct(null_count_exprs),
        }
        return aggregate_row(self.distinct, agg_exprs)

    def imputation_report(self) -> DataFrame:
        """Return the number of imputed values and the mean used for each column that had nulls."""
        rows = [(fill.column, fill.nulls, fill.mean) for fill in self.fills]
        return create_local_dataframe(
            self.distinct.sparkSession,
            rows,
            "column_name string, affected_values bigint, fill_mean double",
        )

    def outlier_report(self) -> DataFrame:
        """Return each trim step in order, with its bounds and the number of rows removed."""
        return trimming.outlier_report(self.distinct.sparkSession, self.trims)

    def audit(self) -> DataFrame:
        """Combine the imputation and outlier reports. The schema is the same even if nothing was imputed."""
        imputation_df = self.imputation_report().selectExpr(
            "'fill_missing' AS step", "*"
        )
        outlier_df = self.outlier_report().selectExpr(
            "'outlier_filter' AS step",
            "feature AS column_name",
            "q_low",
            "q_high",
            "rows_removed",
        )
        return columns.union_by_name([imputation_df, outlier_df])

    def summary(self) -> DataFrame:
        """Return one row reconciling the raw row count: duplicates, invalid temperatures, outliers and rows kept."""
        trimmed_count = sum(trim.rows_removed for trim in self.trims)
        raw_count, distinct_count, valid_count, _ = self.profile
        counts = {
            "raw_rows": raw_count,
            "duplicate_rows": raw_count - distinct_count,
            "temperature_rows": distinct_count - valid_count,
            "trimmed_rows": trimmed_count,
            "final_rows": valid_count - trimmed_count,
            "removed_rows": raw_count - valid_count + trimmed_count,
        }
        row = (
            *counts.values(),
            100 * counts["removed_rows"] / raw_count if raw_count else None,
        )
        return create_local_dataframe(
            self.distinct.sparkSession,
            [row],
            f"{uniform_schema(counts, 'bigint')}, percent_removed double",
        )

    @property
    def _bookkeeping(self) -> list[str]:
        return [self.rules.order_key, *self.rules.lineage, _DUPLICATE_COUNT_COLUMN]

    @property
    def _ordered(self) -> DataFrame:
        return cleaning.filter_ordered_pair(
            self.distinct.drop(_DUPLICATE_COUNT_COLUMN), *self.rules.ordered_pair
        )

    @property
    def _filled(self) -> DataFrame:
        return imputation.apply_fills(self._ordered, self.fills)


def deduplicate_readings(
    df: DataFrame, rules: ImputeRules = IMPUTE, count_column: str = "copies"
) -> DataFrame:
    """Replace sentinels with null and keep the first row of each duplicate group, with its size in ``count_column``."""
    metadata_columns = existing_columns(df, [rules.order_key, *rules.lineage])
    typed_df = columns.cast_double(df, rules.numeric_columns)
    normalized_df = cleaning.replace_sentinels(
        typed_df,
        columns.numeric_columns(typed_df, metadata_columns),
        rules.missing_codes,
    )
    return cleaning.drop_duplicates(normalized_df, metadata_columns, count_column)


def clean_impute(df: DataFrame, rules: ImputeRules = IMPUTE) -> ImputeResult:
    """Fit the cleaning pipeline to ``df``.

    The input is read and shuffled once, for deduplication. All fitting then scans a few columns of
    the materialized result.
    """
    return ImputeResult(
        rules,
        materialize(
            deduplicate_readings(df, rules, _DUPLICATE_COUNT_COLUMN), "distinct"
        ),
    )


def write_audit(result: ImputeResult, output_dir: str) -> None:
    """Overwrite ``<output_dir>/etl_report`` with the audit report as CSV."""
    write_report_csv(result.audit(), f"{output_dir}/etl_report")


def write_outputs(result: ImputeResult, output_dir: str) -> None:
    """Overwrite ``<output_dir>/clean_data`` with the cleaned rows as CSV, and write the audit report."""
    write_csv(result.rows, f"{output_dir}/clean_data")
    write_audit(result, output_dir)


def run_impute_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rules: ImputeRules = IMPUTE,
    schema: str | None = None,
    multiline: bool = False,
) -> ImputeResult:
    """Clean CSV files that share a header and write the outputs.

    The input shape, missing-value counts and removed-row counts are logged and saved to
    ``<output_dir>/run_report.json``. Headers such as ``Max Temperature`` become ``max_temperature``.
    ``schema`` and ``multiline`` are passed to ``sources.tables.scan_csv``.
    """
    result = clean_impute(
        columns.normalize_names(
            scan_csv(spark, input_path, schema, multiline), naming.SNAKE
        ),
        rules,
    )
    null_counts = result.profile.missing.asDict()
    summary = result.summary().collect()[0].asDict()
    log.info(
        "Read %d rows of %d columns from %s",
        summary["raw_rows"],
        len(null_counts),
        input_path,
    )
    log.info("Missing values: %s", null_counts)
    log.info("Cleaning summary: %s", summary)
    write_outputs(result, output_dir)
    write_json_atomic(
        spark,
        f"{output_dir}/run_report.json",
        {"raw_columns": len(null_counts), "missing_values": null_counts, **summary},
    )
    return result
