"""Apply a saved model to score readings and points, and to summarize and map climate regimes."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import aggregate, aggregate_per_column, select, with_columns
from climasift.functions import numeric
from climasift.functions.sql import quote
from climasift.operators import cleaning, scaling, summaries
from climasift.operators.assignment import assign_nearest, assign_nearest_where
from climasift.operators.centers import Centers
from climasift.operators.scaling import Scale, Scales
from climasift.plans import clip, zfilter
from climasift.presets import (
    CLIP,
    COORDINATES,
    LOG_FEATURES,
    TEMPERATURES,
    ZFILTER,
    ClipRules,
    ZFilterRules,
)
from climasift.sources.sinks import write_parquet
from climasift.storage import write_json_atomic, read_text

SCORED = "scored"


@dataclass(frozen=True)
class RegimeModel:
    """Cluster centers in z-score space, together with the scaling parameters that define it."""

    scales: Scales
    centers: Centers

    def __post_init__(self) -> None:
        unscaled_features = [
            name for name in self.centers.features if name not in self.scales
        ]
        if unscaled_features:
            raise ValueError(f"The model has no scale for {unscaled_features}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write scales and centers to one JSON file, so that they are always updated together."""
        scales = {
            name: {"mean": scale.mean, "std": scale.std}
            for name, scale in self.scales.items()
        }
        write_json_atomic(
            spark,
            path,
            {
                "scales": scales,
                "features": self.centers.features,
                "centers": self.centers.rows(),
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RegimeModel:
        """Load a model written by :meth:`save`."""
        payload = json.loads(read_text(spark, path))
        scales = {name: Scale(**fields) for name, fields in payload["scales"].items()}
        return cls(scales, Centers.from_rows(payload["features"], payload["centers"]))


def label_archive(
    archive_df: DataFrame, model: RegimeModel, rules: ClipRules = CLIP
) -> DataFrame:
    """Clean raw readings with the clipping rules and add ``cluster`` and ``distance``, without refitting.

    The features stay in cleaned units; z-scores are used only for cluster assignment.
    """
    cleaned_df = clip.clean_clip(archive_df, "source_file", rules)
    centers = replace(
        model.centers, features=tuple(f"_z_{name}" for name in model.centers.features)
    )
    labeled_df = assign_nearest(
        scaling.zscore(cleaned_df, model.scales, prefix="_z_"), centers
    )
    return select(
        labeled_df,
        [*cleaned_df.columns, "cluster"],
        {"distance": "sqrt(squared_distance)"},
    )


def run_scoring_job(
    archive_df: DataFrame, model: RegimeModel, output_dir: str, rules: ClipRules = CLIP
) -> DataFrame:
    """Overwrite and return the ``<output_dir>/labels`` table: each cleaned reading's id, date, cluster and distance."""
    labeled_df = label_archive(archive_df, model, rules)
    return write_parquet(
        select(labeled_df, ["row_id", "obs_date", "cluster", "distance"]),
        f"{output_dir}/labels",
    )


def site_regimes(labeled_df: DataFrame) -> DataFrame:
    """Return each site's reading count, distinct regime count, and most frequent regime with its share."""
    dominant_df = summaries.dominant_cluster(labeled_df, COORDINATES)
    return dominant_df.selectExpr(
        *COORDINATES,
        "count AS readings",
        "clusters",
        "top_cluster",
        "top_count / count AS top_share",
    )


def regime_share_by_month(labeled_df: DataFrame) -> DataFrame:
    """Return the reading count, monthly share and mean midpoint temperature per month and regime."""
    monthly_df = with_columns(
        cleaning.add_midpoint(labeled_df, *TEMPERATURES, "midpoint"),
        {"month_start": "trunc(obs_date, 'month')"},
    )
    shares_df = summaries.cluster_shares(
        monthly_df, "month_start", {"avg_temp": "avg(midpoint)"}
    )
    return shares_df.withColumnRenamed("count", "readings")


def regime_transitions(labeled_df: DataFrame) -> DataFrame:
    """Count regime transitions between consecutive calendar days, and the distinct sites where each occurs.

    Only the last loaded reading per site and day is used. Transitions across date gaps are excluded.
    ``share`` is the fraction of all transitions from the same regime.
    """
    dated_df = labeled_df.where("obs_date IS NOT NULL")
    daily_df = aggregate(
        dated_df, [*COORDINATES, "obs_date"], {"to_cluster": "max_by(cluster, row_id)"}
    )
    # Each site now has one row per day, so window partition size is bounded by the date range, not the reading count.
    site_window = f"OVER (PARTITION BY {', '.join(COORDINATES)} ORDER BY obs_date)"
    lag_exprs = {
        "from_cluster": f"IF(datediff(obs_date, lag(obs_date) {site_window}) = 1, lag(to_cluster) {site_window}, NULL)"
    }
    transitions_df = with_columns(daily_df, lag_exprs).where("from_cluster IS NOT NULL")
    agg_exprs = {
        "transitions": "count(*)",
        "sites": f"count(DISTINCT {', '.join(COORDINATES)})",
    }
    counts_df = aggregate(transitions_df, ["from_cluster", "to_cluster"], agg_exprs)
    return with_columns(
        counts_df,
        {"share": "transitions / sum(transitions) OVER (PARTITION BY from_cluster)"},
    )


def build_center_map(points_df: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each center in degrees and physical units, with the ``count`` and ``share`` of its assigned points."""
    cluster_sizes = dict(
        summaries.cluster_sizes(assign_nearest(points_df, model.centers)).collect()
    )
    centers_df = model.centers.to_frame(
        points_df.sparkSession,
        {"count bigint": [cluster_sizes.get(c, 0) for c in model.centers.clusters]},
    )
    unscaled_df = scaling.inverse_transform(centers_df, model.scales, LOG_FEATURES)
    return with_columns(
        unscaled_df, {"share": f"try_divide(count, {sum(cluster_sizes.values())})"}
    )


def build_cluster_grid(
    points_df: DataFrame, model: RegimeModel, cell_degrees: float = 5.0
) -> DataFrame:
    """Return the dominant cluster of each non-empty grid cell. Cells are keyed by their south-west corner."""
    cell_exprs = {
        f"cell_{name}": numeric.floor_to(
            numeric.unstandardize(
                quote(name), model.scales[name].mean, model.scales[name].std
            ),
            cell_degrees,
        )
        for name in COORDINATES
    }
    return summaries.dominant_cluster(
        with_columns(assign_nearest(points_df, model.centers), cell_exprs),
        list(cell_exprs),
    )


def label_messages(
    feed_df: DataFrame, model: RegimeModel, rules: ZFilterRules = ZFILTER
) -> DataFrame:
    """Classify each message using the five-sigma rules. Supports streaming DataFrames.

    The original columns are preserved. Adds ``status`` and, for rows whose status is ``scored``,
    ``cluster`` and ``distance``.
    """
    classified_df = zfilter.classify_rows(
        with_columns(feed_df, {"_message": "struct(*)"}),
        model.scales,
        rules,
        passed=SCORED,
    )
    labeled_df = assign_nearest_where(
        classified_df, f"status = '{SCORED}'", model.centers
    )
    return labeled_df.selectExpr(
        "_message.*", "status", "cluster", "sqrt(squared_distance) AS distance"
    )


def standardize_messages(
    feed_df: DataFrame, scales: Scales, rules: ZFilterRules = ZFILTER
) -> DataFrame:
    """Deduplicate valid messages, convert them to z-scores using the saved scales, and add ``is_outlier``.

    Deduplication compares all columns, so pass only the columns that are needed.
    """
    standardized_df = scaling.zscore(
        zfilter.select_valid_rows(feed_df, rules).distinct(), scales
    )
    return with_columns(
        standardized_df,
        {"is_outlier": cleaning.exceeds_limit(rules.features, rules.z_limit)},
    )


def sender_drift(
    feed_df: DataFrame, scales: Scales, rules: ZFilterRules = ZFILTER
) -> DataFrame:
    """Measure drift from the saved statistics per sender, month and feature.

    A jump in ``mean_z`` for one sender suggests a unit change; a jump for all senders suggests stale scales.
    """
    monthly_df = select(
        feed_df,
        ["message_id", "sender", *rules.features],
        {"month_start": "trunc(date(sent_at), 'month')"},
    )

    def build_drift_exprs(feature: str) -> dict[str, str]:
        return {
            "count": "count(*)",
            "mean_z": f"avg({quote(feature)})",
            "max_abs_z": f"max(abs({quote(feature)}))",
            "outlier_count": f"count_if({cleaning.exceeds_limit([feature], rules.z_limit)})",
        }

    standardized_df = standardize_messages(monthly_df, scales, rules)
    return aggregate_per_column(
        standardized_df, rules.features, build_drift_exprs, ["sender", "month_start"]
    )
