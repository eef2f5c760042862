"""Test graph-based nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from climasift.frames import create_local_dataframe
from climasift.llm import queries
from climasift.llm.neighbours import build_graph
from climasift.llm.recall import estimate_recall
from climasift.llm.tables import read_table
from climasift.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.made_up import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def recall(results, vectors, query_ids, k):
    """Return recall@k against the exact nearest neighbours, and validate every score and rank."""
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        ranks, ids, actual_scores = zip(
            *sorted(row[1:] for row in results if row.query_id == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1))
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(actual_scores) == sorted(actual_scores, reverse=True)
        hits += len(
            set(ids) & set(np.argsort(-scores.round(10), kind="stable")[:k].tolist())
        )
    return hits / (k * len(query_ids))


def test_recall_on_realistic_embeddings(spark, data_dir):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert (
        recall(
            queries.nearest_embeddings(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        > 0.95
    )


def test_recall_with_narrow_beam_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()))
    # Half of the queries are not in the graph.
    graph = build_graph(df.where("vec_id % 100 != 50"), 10, degree=16)
    assert (
        graph.neighbourhoods.selectExpr("max(size(members))").first()[0] <= 2 * 16 + 2
    )
    assert (
        recall(
            graph.search(df.where("vec_id % 50 = 0"), 10, 40).collect(),
            vectors,
            range(0, 3000, 50),
            10,
        )
        > 0.9
    )


def test_recall_on_near_duplicate_unit_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=16) + rng.normal(0, 0.002, (2000, 16))
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(np.float64)
    )
    df = table(spark, enumerate(vectors.tolist()))
    graph = build_graph(
        df.selectExpr("vec_id", "CAST(embedding AS array<float>) AS embedding")
    )
    assert (
        recall(
            graph.search(df.where("vec_id % 100 = 0"), 20).collect(),
            vectors,
            range(0, 2000, 100),
            20,
        )
        > 0.95
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1e150, 0.0]),
        (4, [1.0, 0.0]),
    ]
    df = table(spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 5)])
    results_df = build_graph(df).search(df.where("vec_id = 0 OR vec_id >= 5"), 20)
    assert sorted(results_df.collect()) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 4, 1),
        (0, 4, 1, -1e150),
    ]


def test_duplicate_query_vectors_all_return_results_above_broadcast_limit(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    vectors = np.random.default_rng(1).normal(size=(45, 4))
    vectors[::3] = [1.0, 0.0, 2.0, -1.0]
    vectors[::6, 1] = -0.0
    df = table(spark, enumerate(vectors.tolist()))
    results_df = build_graph(df, 5).search(df, 5)
    assert "_salt" in results_df._jdf.queryExecution().optimizedPlan().toString()
    assert recall(results_df.collect(), vectors, range(45), 5) == 1


def test_recall_is_estimated_against_all_rows(spark):
    df = table(
        spark, [(i, [float(min(i, 8)), 1.0]) for i in range(12)] + [(12, None)]
    ).repartition(3)
    results_df = create_local_dataframe(
        spark,
        [(1, 1, 8), (1, 2, 9), (8, 1, 9), (8, 2, 11)],
        "query_id long, rank int, vec_id long",
    )
    assert estimate_recall(df, df.where("vec_id IN (1, 8, 12)"), results_df, 2) == 0.75
    assert estimate_recall(df, df.where("vec_id = 12"), results_df, 2) is None


def test_empty_graph_returns_no_results(spark):
    graph = build_graph(table(spark, []))
    assert graph.search(table(spark, [(1, [1.0])]), 20).collect() == []
    with pytest.raises(ValueError, match="at most 20"):
        graph.search(table(spark, []), 21)
