"""Queries that profile the raw archive before a cleaning pipeline is chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.operators import quantiles, statistics, trimming, units
from climasift.plans import comparison
from climasift.presets import (
    ALL_MISSING_CODES,
    FEATURES,
    HUMIDITY,
    MEASURES,
    MISSING_CODE,
    NUMERIC_COLUMNS,
    PHYSICAL_BOUNDS,
)
from climasift.queries import inputs

_RAW_COLUMNS = ("obs_date", *NUMERIC_COLUMNS, "remark")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows and source columns."""
    return statistics.table_shape(inputs.archive(spark, data_dir).select(*_RAW_COLUMNS))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each source column."""
    return statistics.null_profile(
        inputs.archive(spark, data_dir), _RAW_COLUMNS, MISSING_CODE
    )


def code_and_range_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each feature that sentinel replacement and clamping would change."""
    return statistics.profile_value_ranges(
        inputs.archive(spark, data_dir), FEATURES, ALL_MISSING_CODES, PHYSICAL_BOUNDS
    )


def raw_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each raw feature."""
    return statistics.summarize(
        inputs.archive_with_nulls(spark, data_dir), FEATURES
    ).where("count > 0")


def humidity_units_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file's humidity is a percentage, with the exact percentile used to detect the unit."""
    report = units.unit_report(
        inputs.archive_with_nulls(spark, data_dir, ALL_MISSING_CODES),
        HUMIDITY,
        "source_file",
    )
    return report.withColumnRenamed("value_count", "humidity_values")


def humidity_units_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's humidity unit in a single pass using an approximate percentile."""
    report = units.approx_unit_report(
        inputs.archive_with_nulls(spark, data_dir, ALL_MISSING_CODES),
        HUMIDITY,
        "source_file",
    )
    return report.withColumnRenamed("value_count", "humidity_values")


def quantile_bounds_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact 1st and 99th percentiles and count the values outside them."""
    return quantiles.quantile_bounds(
        inputs.archive_with_nulls(spark, data_dir), FEATURES
    )


def measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact lower and upper quartiles of each measure."""
    return quantiles.quantile_bounds(
        inputs.archive_with_nulls(spark, data_dir), MEASURES, 0.25, 0.75
    )


def quantile_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's 1st and 99th percentiles in a single pass, with at most 0.01% rank error."""
    return quantiles.approx_quantiles(
        inputs.archive_with_nulls(spark, data_dir),
        FEATURES,
        {"q_low": 0.01, "q_high": 0.99},
    )


def trim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading with all five measures, report which sequential exact quantile trim removes it, if any."""
    measures_df = inputs.complete_measures(spark, data_dir)
    return trimming.mark_trimmed(
        measures_df, trimming.fit_trims(measures_df, MEASURES)
    ).select("row_id", "removed_by")


def trim_report_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate bounds for the five sequential quantile trims and the exact row count each removes."""
    trims = trimming.fit_trims(
        inputs.complete_measures(spark, data_dir), MEASURES, rank_error=1e-4
    )
    return trimming.outlier_report(spark, trims)


def cleaner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows accepted by each combination of the three cleaning pipelines."""
    return comparison.cleaner_agreement(inputs.archive(spark, data_dir))
