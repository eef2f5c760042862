"""Queries that each apply one cleaning step to a full table to show its effect in isolation."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climasift.frames import select
from climasift.operators import (
    cleaning,
    columns,
    imputation,
    scaling,
    statistics,
    units,
)
from climasift.plans import impute
from climasift.presets import (
    ALL_MISSING_CODES,
    FEATURES,
    HUMIDITY,
    LOG_FEATURES,
    MEASURES,
    NUMERIC_COLUMNS,
    PHYSICAL_BOUNDS,
    TEMPERATURES,
    ZFILTER,
)
from climasift.queries import inputs


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return select(inputs.archive_with_nulls(spark, data_dir), ["row_id", *FEATURES])


def select_feed_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns that the feed shares with the archive."""
    return columns.select_features(
        inputs.feed(spark, data_dir), NUMERIC_COLUMNS, ["message_id"]
    )


def required_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the archive has all eight feature columns and select them."""
    return columns.require_features(
        inputs.archive(spark, data_dir), FEATURES, ["row_id"]
    )


def union_archive_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive and the feed by column name."""
    return columns.union_by_name(
        [inputs.archive(spark, data_dir), inputs.feed(spark, data_dir)]
    )


def nullify_missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns with all known missing-value sentinels replaced by null."""
    return select(
        inputs.archive_with_nulls(spark, data_dir, ALL_MISSING_CODES),
        ["row_id", *NUMERIC_COLUMNS],
    )


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that have all eight features."""
    return cleaning.drop_incomplete(_features(spark, data_dir), FEATURES)


def drop_inverted_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings whose minimum temperature exceeds their maximum, keeping those where either is null."""
    return cleaning.filter_ordered_pair(
        _features(spark, data_dir), *TEMPERATURES, keep_nulls=True
    )


def clamped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the features to their physical bounds."""
    return cleaning.clip_bounds(_features(spark, data_dir), PHYSICAL_BOUNDS)


def log_transformed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features with a log1p transform applied to precipitation and wind."""
    return cleaning.log1p_columns(_features(spark, data_dir), LOG_FEATURES)


def humidity_as_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's humidity, converted to a fraction if its source file uses percentages."""
    nullified_df = inputs.archive_with_nulls(spark, data_dir, ALL_MISSING_CODES)
    return units.rescale_percent(
        select(nullified_df, ["row_id", "source_file", HUMIDITY]),
        HUMIDITY,
        "source_file",
    )


def midpoint_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's minimum and maximum temperatures and their midpoint."""
    return cleaning.add_midpoint(
        select(_features(spark, data_dir), ["row_id", *TEMPERATURES]),
        *TEMPERATURES,
        "avg_temp",
    )


def float32_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the features to 32-bit floats."""
    return columns.cast_float32(_features(spark, data_dir), FEATURES)


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings within and across files, keeping the first of each with its occurrence count."""
    return impute.deduplicate_readings(inputs.archive(spark, data_dir))


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed messages and count the occurrences of each."""
    return cleaning.drop_duplicates(inputs.feed(spark, data_dir))


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with column means and count the imputed values per reading."""
    numeric_df = select(
        inputs.archive_with_nulls(spark, data_dir), ["row_id", *NUMERIC_COLUMNS]
    )
    return imputation.impute_mean(
        numeric_df, NUMERIC_COLUMNS, count_column="filled_values"
    )


def mean_imputed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five measures with missing values and all known sentinels replaced by column means."""
    measures_df = select(
        inputs.archive_with_nulls(spark, data_dir, ALL_MISSING_CODES),
        ["row_id", *MEASURES],
    )
    return imputation.impute_mean(measures_df, MEASURES)


def raw_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feature to z-scores using its own mean and standard deviation, preserving nulls."""
    features_df = _features(spark, data_dir)
    return scaling.zscore(
        features_df,
        statistics.replace_zero_std(statistics.feature_stats(features_df, FEATURES)),
    )


def filter_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feature points with any absolute z-score above five."""
    return cleaning.filter_zscore(
        inputs.points(spark, data_dir), FEATURES, ZFILTER.z_limit
    )


def measure_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete reading's measures into a vector and explode it to one row per element."""
    assembled_df = scaling.assemble_vector(
        _features(spark, data_dir), MEASURES, "vector", on_invalid="skip"
    )
    return assembled_df.select(
        "row_id", F.posexplode(vector_to_array("vector")).alias("dimension", "value")
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete reading's midpoint temperature and its raw and standardized measures as scalar columns."""
    measures_df = cleaning.add_midpoint(
        inputs.complete_measures(spark, data_dir), *TEMPERATURES, "avg_temp"
    )
    scaled_df = scaling.standard_scale(measures_df, MEASURES, on_invalid="skip")
    return select(
        scaled_df,
        [
            "row_id",
            "avg_temp",
            *MEASURES,
            *(name + scaling.SCALED_SUFFIX for name in MEASURES),
        ],
    )
