"""Test assignment, Lloyd's algorithm, seeding and silhouettes against hand-computed and brute-force results."""

import math

import numpy as np
import pytest

from climasift.frames import create_local_dataframe
from climasift.operators import kmeans, lloyd, mllib, seeding, silhouette, summaries
from climasift.operators.assignment import assign_nearest, assign_nearest_where
from climasift.operators.centers import Centers
from climasift.operators.lloyd import EmptyClusterError, LloydSettings
from climasift.operators.pointset import PointLayout, PointSet
from tests import helpers
from tests.helpers import make_points_df, rows

KEEP_EMPTY = LloydSettings(on_empty="keep")


def make_blobs(groups=4, size=150, num_features=3, spread=1.0):
    rng = np.random.default_rng(3)
    return rng.permutation(
        np.vstack(
            [
                rng.normal(
                    20 * rng.normal(size=num_features), spread, (size, num_features)
                )
                for _ in range(groups)
            ]
        )
    )


@pytest.mark.parametrize(
    "k", [1, 5, 60], ids=["one center", "as an expression", "by the kernel"]
)
def test_assigns_nearest_center_and_breaks_ties_by_lowest_id(spark, k):
    rng = np.random.default_rng(k)
    points = rng.integers(-2, 3, (300, 3))
    vectors = rng.integers(-2, 3, (k, 3))
    df, feature_cols = make_points_df(
        spark, [*points, (math.nan, 0, 0), (0, math.inf, 0)]
    )
    centers = Centers.from_rows(
        feature_cols, [(10 * i, *vector) for i, vector in enumerate(vectors)]
    )
    labels, distances = helpers.nearest(points, vectors)
    expected = list(zip(range(300), 10 * labels, distances, strict=True))
    assert (
        rows(assign_nearest(df, centers), "id", "cluster", "squared_distance")
        == expected
    )
    unlabeled = [(300, None, None), (301, None, None)]
    assert (
        rows(
            assign_nearest_where(df, "id < 300", centers),
            "id",
            "cluster",
            "squared_distance",
        )
        == expected + unlabeled
    )


def test_assignment_supports_array_columns(spark):
    df = create_local_dataframe(
        spark,
        enumerate([[9.0, 9.0], [1.0], None, [1.0, None], [0.0, 1.0]]),
        "id int, v array<float>",
    )
    layout = PointLayout.array("v", 2)
    labeled_df = assign_nearest(
        df, Centers.numbered(layout.names, [[0, 0], [10, 10]]), layout=layout
    )
    assert rows(labeled_df, "id", "cluster", "squared_distance") == [
        (0, 1, 2),
        (4, 0, 1),
    ]


@pytest.mark.parametrize(
    "bad_rows", [[(0, 1.0), (0, 2.0)], [(0, math.nan)], [(0, None)], [(0, 1.0, 2.0)]]
)
def test_rejects_malformed_centers(bad_rows):
    with pytest.raises(ValueError):
        Centers.from_rows(["x"], bad_rows)


@pytest.mark.parametrize(
    ("points", "centers", "shifts", "score"),
    [
        ([(0, 0), (10, 0), (0, 2), (10, 2)], [[0, 1], [10, 1]], [1, 0], 98 / 102),
        ([(0, 0), (0, 2), (10, 0), (10, 2)], [[5, 0], [5, 2]], [5, 0], -0.46),
    ],
)
def test_lloyd_with_first_k_init_depends_on_point_order(
    spark, points, centers, shifts, score
):
    with PointSet(*make_points_df(spark, points)) as point_set:
        history = list(
            lloyd.kmeans_lloyd(
                point_set, seeding.init_first_k(point_set, 2, ["id"]), LloydSettings()
            )
        )
        scores = silhouette.mean_silhouettes(point_set, {"last": history[-1].totals})
    assert history[-1].centers.vectors.tolist() == centers
    assert [(step.max_shift, step.converged) for step in history] == list(
        zip(shifts, [False, True], strict=True)
    )
    assert scores["last"] == pytest.approx(score)


def test_final_summary_runs_one_extra_iteration(spark):
    with PointSet(*make_points_df(spark, [(0,), (1,), (2,), (10,)])) as points:
        last_iteration = lloyd.train(
            points,
            seeding.init_first_k(points, 2, ["id"]),
            LloydSettings(max_iterations=1),
        )
        summary = lloyd.kmeans_final_summary(points, last_iteration.centers)
    assert last_iteration.centers.vectors.ravel() == pytest.approx([0, 13 / 3])
    assert rows(summary.to_frame(spark)) == [(0, 1, 3), (1, 10, 1)]


def test_empty_cluster_raises_or_keeps_its_center(spark):
    with PointSet(*make_points_df(spark, [(5,), (5,), (9,)])) as points:
        initial_centers = seeding.init_first_k(points, 2, ["id"])
        with pytest.raises(EmptyClusterError, match=r"\[1\]"):
            lloyd.train(points, initial_centers, LloydSettings())
        assert lloyd.train(
            points, initial_centers, KEEP_EMPTY
        ).centers.vectors.ravel().tolist() == [9, 5]
        with pytest.raises(ValueError, match="4 clusters from 3 points"):
            seeding.init_first_k(points, 4, ["id"])


def test_multi_model_training_matches_independent_training(spark):
    data = make_blobs(spread=15)
    df, feature_cols = make_points_df(spark, data)
    last_iteration_by_k = {}
    with PointSet(df, feature_cols) as points:
        for step in lloyd.multi_model_lloyd(
            points,
            {k: Centers.numbered(feature_cols, data[:k]) for k in (1, 3, 7)},
            KEEP_EMPTY,
        ):
            last_iteration_by_k |= step
    for k, iteration in last_iteration_by_k.items():
        centers, num_iterations = helpers.lloyd(data, data[:k], 20, 0.001)
        assert (iteration.centers.vectors, iteration.number) == (
            pytest.approx(centers),
            num_iterations,
        )


def test_momentum_converges_in_fewer_iterations_without_increasing_cost(spark):
    data = np.random.default_rng(5).random((20_000, 2)) * [3, 1]
    df, feature_cols = make_points_df(spark, data, partitions=1)
    initial_centers = Centers.numbered(feature_cols, data[:5])
    with PointSet(df, feature_cols) as points:
        baseline = lloyd.train(points, initial_centers, LloydSettings(200, 1e-4))
        history = list(
            lloyd.kmeans_lloyd(
                points, initial_centers, LloydSettings(200, 1e-4, momentum=0.9)
            )
        )
    costs = [step.totals.cost for step in history]
    centers = history[-1].centers.vectors
    assert history[-1].converged
    assert len(history) < baseline.number
    assert costs == sorted(costs, reverse=True)
    assert helpers.means(data, centers) == pytest.approx(centers, abs=2e-4)


def test_momentum_step_that_empties_a_cluster_is_rolled_back(spark):
    with PointSet(
        *make_points_df(spark, [(7,), (10,), (14,), (17,), (20,), (21,)])
    ) as points:
        initial_centers = seeding.init_first_k(points, 3, ["id"])
        history = list(
            lloyd.kmeans_lloyd(
                points, initial_centers, LloydSettings(on_empty="error", momentum=0.9)
            )
        )
    assert history[3].totals is history[2].totals
    assert history[-1].converged
    assert history[-1].centers.vectors.ravel().tolist() == [8.5, 15.5, 20.5]


def test_tree_reduce_merges_all_partitions(spark):
    data = make_blobs()
    with PointSet(*make_points_df(spark, data, partitions=11), fan_in=2) as points:
        assert points.reduce(lambda block: block.sum(axis=1)) == pytest.approx(
            data.sum(axis=0)
        )


def test_training_recovers_from_cache_eviction_and_unpersists_on_exit(spark):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())

    data = make_blobs(spread=15)
    initial_rdd_ids = get_cached_rdd_ids()
    df, feature_cols = make_points_df(spark, data)
    with PointSet(df, feature_cols) as points:
        for iteration in lloyd.kmeans_lloyd(
            points, Centers.numbered(feature_cols, data[:4]), KEEP_EMPTY
        ):
            (rdd_id,) = get_cached_rdd_ids() - initial_rdd_ids
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )
    assert iteration.centers.vectors == pytest.approx(
        helpers.lloyd(data, data[:4], 20, 0.001)[0]
    )
    assert get_cached_rdd_ids() <= initial_rdd_ids


def test_random_init_samples_only_from_first_n_points(spark):
    df = (
        spark.range(1, 501)
        .selectExpr("id DIV 7 AS chunk", "id", "double(id) AS x")
        .repartition(5)
    )
    with PointSet(df, ["x"]) as points:
        centers, ranks = seeding.init_random_k(points, 8, 30, ["chunk", "id"])
        assert seeding.init_random_k(points, 8, 30, ["chunk", "id"])[1] == ranks
        with pytest.raises(ValueError, match="8 clusters from 5 points"):
            seeding.init_random_k(points, 8, 5, ["chunk", "id"])
    assert centers.vectors.ravel().tolist() == ranks
    assert len(set(ranks)) == 8
    assert max(ranks) <= 30


def test_fit_recovers_blobs_and_small_outlier_cluster_regardless_of_partitioning(spark):
    data = np.vstack([make_blobs(groups=5), [[5000.0] * 3] * 2])
    fitted_centers = []
    for num_partitions in (1, 6):
        with PointSet(*make_points_df(spark, data, num_partitions)) as points:
            fitted_centers.append(kmeans.kmeans_fit(points, 6).vectors)
    assert fitted_centers[0] == pytest.approx(fitted_centers[1])
    assert sorted(np.bincount(helpers.nearest(data, fitted_centers[0])[0])) == [
        2,
        150,
        150,
        150,
        150,
        150,
    ]


def test_fit_caps_k_at_distinct_point_count(spark):
    with PointSet(
        *make_points_df(spark, [(0.0,)] * 3000 + [(-0.0,), (1.0,), (1.5,)])
    ) as points:
        assert sorted(kmeans.kmeans_fit(points, 8).vectors.ravel()) == [0, 1, 1.5]


def test_fit_cost_and_silhouette_are_consistent_with_mllib(spark):
    df, feature_cols = make_points_df(spark, make_blobs(groups=6, spread=12))
    mllib_centers = mllib.cluster_centers(mllib.fit_model(df, feature_cols, 6))
    with PointSet(df, feature_cols) as points:
        totals = lloyd.multi_model_cluster_totals(
            points, {"ours": kmeans.kmeans_fit(points, 6), "theirs": mllib_centers}
        )
        scores = silhouette.mean_silhouettes(points, totals)
    assert totals["ours"].cost <= 1.02 * totals["theirs"].cost
    assert scores["theirs"] == pytest.approx(
        mllib.silhouette(assign_nearest(df, mllib_centers), feature_cols)
    )


def test_sweep_logs_and_excludes_invalid_k(spark, caplog):
    with PointSet(*make_points_df(spark, make_blobs())) as points:
        sweep = kmeans.sweep_k(points, [6, 0, 1, 4])
    assert sweep.best_k == 4
    assert (sweep.scores[0], sweep.scores[1]) == (None, None)
    assert "k=0 failed" in caplog.text
    assert "k=1 cannot win" in caplog.text


def test_sweep_continues_after_training_failure(spark, caplog):
    with PointSet(*make_points_df(spark, [(0,), (9,), (9,), (1,)])) as points:
        sweep = kmeans.sweep_k_from_first_points(
            points, ["id"], [2, 3], LloydSettings(on_empty="error")
        )
    assert list(sweep.models) == [2]
    assert "k=3 failed" in caplog.text


def test_select_best_key_prefers_first_on_ties_and_ignores_nan():
    assert kmeans.select_best_key({3: math.nan, 4: 0.5, 5: 0.5, 6: None}) == 4
    assert kmeans.select_best_key({3: math.nan}) is None


@pytest.mark.parametrize("clusters_per_pass", [100, 2])
def test_point_silhouettes_match_pairwise_reference(spark, clusters_per_pass):
    data = make_blobs(size=25, spread=10)
    df, feature_cols = make_points_df(spark, data)
    labeled_df = df.selectExpr(
        "*", "IF(id = 0, 'alone', concat('group', id % 4)) AS label"
    )
    actual = rows(
        silhouette.silhouette_by_point(
            labeled_df, feature_cols, "label", ["id"], clusters_per_pass
        )
    )
    labels = np.array([label for _, label, _, _ in actual])
    assert [score for *_, score in actual] == pytest.approx(
        helpers.silhouettes(data, labels)
    )
    for point_id, label, neighbor, _ in actual:
        mean_squared_distances = {
            other: np.square(data[labels == other] - data[point_id]).sum(axis=1).mean()
            for other in set(labels) - {label}
        }
        assert neighbor == min(mean_squared_distances, key=mean_squared_distances.get)


def test_silhouette_edge_cases(spark):
    df, feature_cols = make_points_df(spark, [(0.1,)] * 9)
    assert set(
        rows(
            silhouette.silhouette_by_point(
                df.selectExpr("*", "1 AS cluster"), feature_cols
            )
        )
    ) == {(1, None, None)}
    coincident_df = silhouette.silhouette_by_point(
        df.selectExpr("*", "id % 3 AS cluster"), feature_cols
    )
    assert set(rows(coincident_df)) == {(0, 1, 0), (1, 0, 0), (2, 0, 0)}


@pytest.mark.parametrize(
    ("partners", "tolerance"), [(10_000, 1e-6), (silhouette.SAMPLES_PER_CLUSTER, 0.01)]
)
def test_euclidean_estimate_is_exact_for_small_clusters_and_robust_to_outliers(
    spark, partners, tolerance
):
    rng = np.random.default_rng(4)
    data = np.vstack(
        [
            rng.normal(-2, 1, (3000, 2)),
            rng.normal(2, 1, (1000, 2)),
            [[-2, -2]] * 2000,
            [[-8000, 0]],
        ]
    )
    df, feature_cols = make_points_df(spark, data)
    centers = Centers.numbered(feature_cols, [[-2, -2], [2, 2], [500, 500]])
    with PointSet(df, feature_cols) as points:
        estimate = silhouette.estimate_euclidean_silhouette(
            points, lloyd.cluster_totals(points, centers), "id", partners
        )
    exact = helpers.silhouettes(
        data, helpers.nearest(data, centers.vectors)[0], squared=False
    ).mean()
    assert estimate == pytest.approx(exact, abs=tolerance)


def test_extreme_points_break_ties_by_key(spark):
    labeled_df = spark.range(500).selectExpr(
        "id", "int(id = 499) AS cluster", "double(id = 77) AS squared_distance"
    )
    assert rows(
        summaries.extreme_points(labeled_df, "id", 2), "cluster", "side", "place", "id"
    ) == [
        (0, "farthest", 1, 77),
        (0, "farthest", 2, 0),
        (0, "nearest", 1, 0),
        (0, "nearest", 2, 1),
        (1, "farthest", 1, 499),
        (1, "nearest", 1, 499),
    ]
