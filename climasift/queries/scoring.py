"""Queries that score readings with the saved scaling parameters and current model, and build regime maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import select
from climasift.plans import regimes
from climasift.presets import FEATURES
from climasift.queries import inputs
from climasift.storage import create_scratch_folder


def _labeled_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.label_archive(
        inputs.archive(spark, data_dir), inputs.regime_model(spark, data_dir)
    )


def score_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each valid reading's regime and distance to its cluster center."""
    model = inputs.regime_model(spark, data_dir)
    return regimes.run_scoring_job(
        inputs.archive(spark, data_dir), model, create_scratch_folder(spark, "scoring")
    )


def site_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent regime at each site."""
    return regimes.site_regimes(_labeled_archive(spark, data_dir))


def regime_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regime's share of readings per month."""
    return regimes.regime_share_by_month(_labeled_archive(spark, data_dir))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regime transitions between consecutive days at the same site, including self-transitions."""
    return regimes.regime_transitions(_labeled_archive(spark, data_dir))


def center_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's centers in degrees and physical units, with cluster sizes, for a world map."""
    return regimes.build_center_map(
        inputs.points(spark, data_dir), inputs.regime_model(spark, data_dir)
    )


def cluster_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent cluster in each five-degree grid cell, using all feature points."""
    return regimes.build_cluster_grid(
        inputs.points(spark, data_dir), inputs.regime_model(spark, data_dir)
    )


def zscore_with_saved_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize valid messages with the saved scaling parameters and flag outliers beyond five sigma."""
    messages = select(inputs.feed(spark, data_dir), ["message_id", *FEATURES])
    return regimes.standardize_messages(messages, inputs.saved_scales(spark, data_dir))


def sender_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sender's monthly feature drift relative to the saved scaling parameters."""
    return regimes.sender_drift(
        inputs.feed(spark, data_dir), inputs.saved_scales(spark, data_dir)
    )
