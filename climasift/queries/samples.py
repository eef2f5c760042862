"""Reproducible samples of the feature points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.operators import sampling
from climasift.operators.columns import union_by_name
from climasift.plans import report
from climasift.queries import inputs
from climasift.storage import checkpoint, create_scratch_folder

TRAINING_FRACTION = 0.1
INIT_SAMPLE_SIZE = 8
PLOT_SAMPLE_SIZE = 200_000


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the points for faster training."""
    return sampling.sample_rows(
        inputs.points(spark, data_dir), TRAINING_FRACTION, "point_id"
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 2% of the raw readings for manual inspection."""
    return sampling.sample_rows(inputs.archive(spark, data_dir), 0.02, "row_id")


def plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ``PLOT_SAMPLE_SIZE`` points for a scatter plot."""
    return sampling.sample_n(
        inputs.points(spark, data_dir), PLOT_SAMPLE_SIZE, "point_id"
    )


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plot sample and a smaller sample drawn from it for center initialization."""
    plot_df = checkpoint(plot_sample(spark, data_dir))
    samples = {
        INIT_SAMPLE_SIZE: sampling.sample_n(plot_df, INIT_SAMPLE_SIZE, "point_id"),
        PLOT_SAMPLE_SIZE: plot_df,
    }
    return union_by_name(
        sample.selectExpr(f"{size} AS sample_size", "*")
        for size, sample in samples.items()
    )


def coordinate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sampled coordinates and cluster labels for the current model's scatter plot."""
    points = inputs.points(spark, data_dir)
    centers = inputs.saved_model(spark, data_dir)
    sample = checkpoint(report.coordinate_sample(points, centers, "point_id"))
    report.write_coordinate_sample(
        sample, "point_id", create_scratch_folder(spark, "map-sample")
    )
    return sample
