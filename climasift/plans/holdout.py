"""Temporal holdout validation: train the regime model on earlier years and evaluate it on later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from climasift.frames import aggregate, with_columns
from climasift.functions.sql import literal
from climasift.operators import lloyd, seeding
from climasift.operators.assignment import assign_nearest
from climasift.operators.pointset import PointSet
from climasift.plans import training, zfilter
from climasift.plans.regimes import RegimeModel
from climasift.presets import ZFILTER, ZFilterRules

TEST_FROM = date(2022, 1, 1)
MODEL_FILE = "model.json"


def run_holdout_job(
    archive: DataFrame,
    output: str,
    test_from: date = TEST_FROM,
    k: int = training.DEFAULT_K,
    rules: ZFilterRules = ZFILTER,
) -> DataFrame:
    """Fit scaling parameters and centers on readings before ``test_from`` and save them to ``<output>/model.json``.

    The saved model is then applied to all readings with a non-null date. Returns one row per ``period``
    (``train`` or ``test``) and cluster, with the number of ``readings``, their ``share`` of the period
    and their ``mean_distance`` from the center.
    """
    spark = archive.sparkSession
    is_train = f"obs_date < {literal(test_from)}"
    cleaned = zfilter.clean_zfilter(archive.where(is_train), rules)
    with PointSet(cleaned.rows, rules.features) as points:
        initial_centers = seeding.init_first_distinct_k(points, k, ["row_id"])
        centers = lloyd.train(
            points, initial_centers, training.LENIENT_SETTINGS
        ).centers
    RegimeModel(cleaned.stats, centers).save(spark, f"{output}/{MODEL_FILE}")

    model = RegimeModel.load(spark, f"{output}/{MODEL_FILE}")
    split_df = with_columns(
        archive.where("obs_date IS NOT NULL"),
        {"period": f"IF({is_train}, 'train', 'test')"},
    )
    labeled_df = assign_nearest(
        zfilter.kept_rows(split_df, model.scales, rules), model.centers
    )
    agg_exprs = {"readings": "count(*)", "mean_distance": "avg(sqrt(squared_distance))"}
    share_expr = "readings / sum(readings) OVER (PARTITION BY period) AS share"
    metrics_df = aggregate(labeled_df, ["period", "cluster"], agg_exprs)
    return metrics_df.selectExpr(
        "period", "cluster", "readings", share_expr, "mean_distance"
    )
