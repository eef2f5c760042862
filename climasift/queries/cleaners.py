"""Queries that run the three cleaning pipelines on the archive and return rows, audits and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import select
from climasift.operators.statistics import stats_to_df
from climasift.plans import clip, impute, zfilter
from climasift.presets import FEATURES
from climasift.queries import inputs
from climasift.sources.model_files import write_stats_csv
from climasift.storage import create_scratch_folder


def _fit_impute_for_reports(spark: SparkSession, data_dir: str) -> impute.ImputeResult:
    """Fit without provenance columns for cheaper deduplication. Reports do not depend on which duplicate is kept."""
    return impute.clean_impute(
        inputs.archive(spark, data_dir).drop("row_id", "source_file")
    )


def _fit_zfilter(spark: SparkSession, data_dir: str) -> zfilter.ZFilterResult:
    return zfilter.clean_zfilter(inputs.archive(spark, data_dir))


def imputed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive rows cleaned by the imputation pipeline."""
    return impute.clean_impute(inputs.archive(spark, data_dir)).rows


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of imputed values and the fill mean for each imputed column."""
    return _fit_impute_for_reports(spark, data_dir).imputation_report()


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputation pipeline's five outlier trimming steps, in order."""
    return _fit_impute_for_reports(spark, data_dir).outlier_report()


def impute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputation and outlier trimming audit as CSV and return it."""
    result = _fit_impute_for_reports(spark, data_dir)
    impute.write_audit(result, create_scratch_folder(spark, "impute-audit"))
    return result.audit()


def impute_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the imputation pipeline's row counts: raw, removed at each step and final."""
    return _fit_impute_for_reports(spark, data_dir).summary()


def clipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's features after the clipping pipeline, transformed but not standardized."""
    return select(
        clip.clean_clip(inputs.archive(spark, data_dir), "source_file"),
        ["row_id", *FEATURES],
    )


def clip_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clipping pipeline's feature statistics, save them as JSON and return them."""
    return stats_to_df(
        spark,
        clip.fit_and_save_stats(
            clipped_rows(spark, data_dir), create_scratch_folder(spark, "clip-stats")
        ),
    )


def zfiltered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's standardized features after z-score filtering."""
    return select(_fit_zfilter(spark, data_dir).rows, ["row_id", *FEATURES])


def zfilter_rejection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by the z-score filter, by reason."""
    return _fit_zfilter(spark, data_dir).rejection_counts()


def zfilter_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by the z-score filter, by source file and reason."""
    return _fit_zfilter(spark, data_dir).rejection_counts(["source_file"])


def zscore_outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier values that cause the z-score filter to drop a row."""
    outliers_df = _fit_zfilter(spark, data_dir).outlier_values(
        ["row_id", "source_file"]
    )
    return select(outliers_df, ["row_id", "feature", "source_file", "raw_value", "z"])


def zfilter_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted means and standard deviations, and return statistics before and after z-score filtering."""
    result = _fit_zfilter(spark, data_dir)
    write_stats_csv(spark, result.stats, create_scratch_folder(spark, "zfilter-stats"))
    return result.stats_shift()
