"""Tests for the rule ensemble and the quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from climasift.frames import create_local_dataframe
from climasift.llm import quality, queries
from climasift.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from climasift.llm.tables import read_table
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(3000, bool), rng.random((3000, 30)) < 0.4])
    labels = rng.random(3000) < 1 / (
        1 + np.exp(1 - 3 * design[:, 1] + 2 * design[:, 2])
    )
    weights = lasso_logistic(design, labels, 40)
    gradient = (1 / (1 + np.exp(-(design @ weights))) - labels) @ design
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx([0, -40, 40], abs=0.5)
    assert np.abs(gradient[3:]).max() <= 40


def test_ensemble_learns_conjunction_and_compiles_to_native_expressions(spark):
    x, y, noise = np.random.default_rng(0).random((3, 4000))
    labels = ((x > 0.3) & (y <= 0.6)).astype(int)
    model = fit_rule_ensemble(
        {"x": x[:3000], "y": y[:3000], "noise": noise[:3000]}, labels[:3000]
    )
    assert "x > 0.3" in str(model) or "x > 0.29" in str(model)
    assert len(model.weights) < 40

    holdout_df = spark.createDataFrame(
        pa.table({"x": x, "y": y, "noise": noise, "label": labels})[3000:]
    ).repartition(2)
    scored_df = holdout_df.select("label", model.probability(F.struct("*")))
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert (
        np.mean([label == (score >= 0.5) for label, score in scored_df.collect()])
        > 0.98
    )


def test_ensemble_does_not_overfit_label_noise():
    x, noise_feature, flip_draws = np.random.default_rng(0).random((3, 2000))
    model = fit_rule_ensemble(
        {"x": x, "other": noise_feature}, ((x > 0.2) ^ (flip_draws < 0.15)).astype(int)
    )
    high_weight_rules = [
        rule for rule, weight in model.weights.items() if abs(weight) > 0.5
    ]
    assert high_weight_rules
    assert all(
        any(c.statistic == "x" and abs(c.threshold - 0.2) < 0.02 for c in rule)
        for rule in high_weight_rules
    )
    assert len(model.weights) < 25


def test_holdout_accuracy_on_realistic_documents(spark, data_dir):
    predictions_df = queries.quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    by_label = predictions_df.where("held_out").groupBy("quality")
    accuracies = dict(by_label.agg(F.expr("avg(int(predicted = quality))")).collect())
    assert accuracies[0] >= 0.9
    assert accuracies[1] >= 0.98


def test_holdout_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    labels_df = read_table(spark, data_dir, "labels")
    docs_df = read_table(spark, data_dir, "documents")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HOLDOUT_CONDITION}, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    model = queries.quality_model(spark, docs_df.repartition(3), str(tmp_path))
    assert model == queries.quality_model(spark, docs_df, data_dir)


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    rows = [
        (
            i,
            (
                generate_text(i, 80)
                if i % 4
                else generate_text(i, 80).replace(" ", " ### ")
            ),
        )
        for i in range(200)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(150)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (5000, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + make_edge_case_documents())
    )
    model = quality.train_quality_model(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA), max_rows=100
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert {
        row.doc_id for row in filtered_df.where("doc_id BETWEEN 0 AND 199").collect()
    } == {i for i in range(200) if i % 4}
    scores = [row.score for row in quality.score_quality(docs_df, model).collect()]
    assert len(scores) == docs_df.count()
    assert all(0 <= score <= 1 for score in scores)


def test_model_trained_without_labels_rejects_nothing(spark):
    model = quality.train_quality_model(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_quality(documents(spark, [(1, None)]), model).collect() == [
        (1, None, 0.5)
    ]
    assert quality.drop_low_quality(documents(spark, []), model).collect() == []
