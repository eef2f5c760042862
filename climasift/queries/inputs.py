"""Loaders for the tables and saved models that queries read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.operators.assignment import assign_nearest
from climasift.operators.centers import Centers
from climasift.operators.cleaning import drop_incomplete, replace_sentinels
from climasift.operators.pointset import PointLayout, PointSet
from climasift.operators.scaling import Scales
from climasift.plans.regimes import RegimeModel
from climasift.presets import FEATURES, MEASURES, MISSING_CODE, NUMERIC_COLUMNS
from climasift.sources.model_files import models_from_table, scales_from_table
from climasift.sources.tables import load_table

CURRENT_MODEL = "k8"
STALE_MODEL = "old8"
EMBEDDING = PointLayout.array("embedding", 64)


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw observations."""
    return load_table(spark, data_dir, "observations")


def archive_with_nulls(
    spark: SparkSession, data_dir: str, sentinels: tuple[float, ...] = MISSING_CODE
) -> DataFrame:
    """Load the observations with missing numeric values normalized to null."""
    return replace_sentinels(archive(spark, data_dir), NUMERIC_COLUMNS, sentinels)


def complete_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``row_id`` and the five measures, dropping observations with any missing measure."""
    return drop_incomplete(archive(spark, data_dir), MEASURES, MISSING_CODE).select(
        "row_id", *MEASURES
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed messages, including duplicates."""
    return load_table(spark, data_dir, "observation_feed")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature points whose eight features are all finite."""
    return drop_incomplete(load_table(spark, data_dir, "feature_points"), FEATURES)


def point_set(spark: SparkSession, data_dir: str) -> PointSet:
    """Load the feature points as a ``PointSet`` for training."""
    return PointSet(load_table(spark, data_dir, "feature_points"), FEATURES)


def saved_models(spark: SparkSession, data_dir: str) -> dict[str, Centers]:
    """Load all saved models, keyed by name."""
    return models_from_table(load_table(spark, data_dir, "saved_centers"), FEATURES)


def saved_model(
    spark: SparkSession, data_dir: str, name: str = CURRENT_MODEL
) -> Centers:
    """Load a saved model by name."""
    models = saved_models(spark, data_dir)
    if name not in models:
        raise ValueError(f"No stored model is named {name!r}; there are {list(models)}")
    return models[name]


def saved_scales(spark: SparkSession, data_dir: str) -> Scales:
    """Load the scaling parameters used to train the saved models."""
    return scales_from_table(load_table(spark, data_dir, "saved_scales"))


def regime_model(spark: SparkSession, data_dir: str) -> RegimeModel:
    """Load the current model with its scaling parameters."""
    return RegimeModel(saved_scales(spark, data_dir), saved_model(spark, data_dir))


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its nearest ``cluster`` in the current model and its ``squared_distance`` to it."""
    return assign_nearest(
        load_table(spark, data_dir, "feature_points"), saved_model(spark, data_dir)
    )
