"""Tests for approximate and randomized queries, validated against brute-force results."""

import numpy as np
import pytest

from climasift.operators.kmeans import SWEEP_KS
from climasift.presets import FEATURES, MEASURES
from climasift.queries import (
    cleaners_sql,
    evaluation,
    fitting,
    landing_sql,
    profiling,
    samples,
    training,
)
from climasift.queries.common_sql import (
    ALL_CODES,
    COLUMNS,
    POINTS,
    expand_per_column,
    marked,
)
from tests import helpers
from tests.compare import run_sql
from tests.helpers import (
    assert_near_rank,
    assert_converged,
    collect_matrix,
    rows,
    sql_matrix,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def numbered_points(folder):
    return sql_matrix(f"WITH {POINTS} SELECT * FROM points ORDER BY point_id", folder)


@pytest.fixture
def points(numbered_points):
    return numbered_points[:, 1:]


@pytest.fixture
def labels(points, folder):
    centers = sql_matrix(
        f"SELECT {COLUMNS} FROM saved_centers WHERE model_name = 'k8' ORDER BY cluster_no",
        folder,
    )
    return helpers.nearest(points, centers)[0]


def counts(df):
    return [count for _, count in rows(df, "cluster", "count")]


def get_single_value(df, column):
    (value,) = {row[column] for row in df.collect()}
    return value


def assert_sampled_from(sample_df, population):
    sampled_rows = rows(sample_df)
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert set(sampled_rows) <= set(map(tuple, population))


def test_approximate_bounds_are_within_rank_error(spark, folder):
    table = run_sql(marked("observations"), folder)
    result_rows = profiling.quantile_bounds_approx(spark, folder).collect()
    assert [row.feature for row in result_rows] == list(FEATURES)
    for row in result_rows:
        values = table[row.feature].drop_null().to_numpy()
        assert row.value_count == len(values)
        assert_near_rank(values, row.q_low, 0.01)
        assert_near_rank(values, row.q_high, 0.99)


def test_approximate_trim_report_has_exact_row_counts(spark, folder):
    remaining = (
        run_sql(marked("observations"), folder)
        .to_pandas()
        .dropna(subset=list(MEASURES))
    )
    steps = profiling.trim_report_approx(spark, folder).orderBy("step_no").collect()
    assert [step.feature for step in steps] == list(MEASURES)
    for step in steps:
        values = remaining[step.feature].to_numpy()
        assert_near_rank(values, step.q_low, 0.01)
        assert_near_rank(values, step.q_high, 0.99)
        remaining = remaining[remaining[step.feature].between(step.q_low, step.q_high)]
        assert (step.rows_before, step.rows_removed) == (
            len(values),
            len(values) - len(remaining),
        )


def test_approximate_humidity_units(spark, folder):
    table = run_sql(marked("observations", codes=ALL_CODES), folder).to_pandas()
    result_rows = profiling.humidity_units_approx(spark, folder).collect()
    assert sorted(row.source_file for row in result_rows) == sorted(
        set(table.source_file)
    )
    for row in result_rows:
        values = (
            table[table.source_file == row.source_file]
            .relative_humidity.dropna()
            .to_numpy()
        )
        assert row.humidity_values == len(values)
        if len(values):
            assert_near_rank(values, row.p99, 0.99)
            assert row.is_percent == (row.p99 > 1.5)
        else:
            assert (row.p99, row.is_percent) == (None, False)


def test_approximate_cluster_quantiles(spark, folder, points, labels):
    result_rows = evaluation.cluster_quantiles_approx(spark, folder).collect()
    assert len(result_rows) == len(set(labels)) * len(FEATURES)
    for row in result_rows:
        values = points[labels == row.cluster, FEATURES.index(row.feature)]
        assert row["count"] == len(values)
        for value, probability in (
            (row.q_low, 0.01),
            (row.q_mid, 0.5),
            (row.q_high, 0.99),
        ):
            assert_near_rank(values, value, probability)


def test_euclidean_silhouette_estimate_is_close_to_exact_score(
    spark, folder, points, labels
):
    result = evaluation.silhouette_euclidean_estimate(spark, folder).first()
    assert (result.total_points, result.occupied_clusters) == (
        len(points),
        len(set(labels)),
    )
    assert result.silhouette == pytest.approx(
        helpers.silhouettes(points, labels, squared=False).mean(), abs=0.01
    )


def test_training_sample(spark, folder, numbered_points):
    sample_df = samples.training_sample(spark, folder)
    assert_sampled_from(sample_df, numbered_points)
    assert (
        abs(sample_df.count() - len(numbered_points) / 10)
        <= 1.5 * len(numbered_points) ** 0.5
    )


def test_spot_check_sample(spark, folder):
    ids = set(run_sql("SELECT row_id FROM observations", folder)["row_id"].to_pylist())
    sampled_ids = [
        row.row_id for row in samples.spot_check_sample(spark, folder).collect()
    ]
    assert len(set(sampled_ids) & ids) == len(sampled_ids)
    assert abs(len(sampled_ids) - len(ids) / 50) <= 0.7 * len(ids) ** 0.5


def test_fixed_size_samples(spark, folder, numbered_points):
    all_samples_df = samples.fixed_size_sample(spark, folder)
    for size in (8, 200_000):
        sample_df = all_samples_df.where(f"sample_size = {size}").drop("sample_size")
        assert_sampled_from(sample_df, numbered_points)
        assert sample_df.count() == min(size, len(numbered_points))
    assert samples.plot_sample(spark, folder).count() == len(numbered_points)


def test_coordinate_sample(spark, folder, numbered_points, labels):
    sample_df = samples.coordinate_sample(spark, folder)
    assert_sampled_from(sample_df, np.column_stack([numbered_points[:, :3], labels]))
    assert abs(sample_df.count() - len(labels) / 50) <= 0.7 * len(labels) ** 0.5


def test_random_initial_centers_match_points_at_reported_ranks(spark, folder):
    ranked_points = sql_matrix(
        f"WITH {landing_sql.text_points()} SELECT {COLUMNS} FROM text_points ORDER BY file_path, line_no",
        folder,
    )
    result_df = training.random_initial_centers(spark, folder)
    ranks = collect_matrix(result_df, ["start_rank"]).astype(int).ravel()
    assert len(set(ranks)) == 8
    assert (collect_matrix(result_df) == ranked_points[ranks - 1]).all()


def test_trainer_input_matches_complete_points(spark, folder, numbered_points):
    assert rows(fitting.trainer_input(spark, folder)) == list(
        map(tuple, numbered_points)
    )


def test_kmeans_fit(spark, folder, points):
    result_df = fitting.kmeans_fit(spark, folder)
    assert_converged(points, collect_matrix(result_df), counts(result_df))
    assert collect_matrix(result_df, ["cost"]).ravel() == pytest.approx(
        np.bincount(*helpers.nearest(points, collect_matrix(result_df)))
    )
    assert (result_df.count(), get_single_value(result_df, "total_points")) == (
        8,
        len(points),
    )


@pytest.mark.parametrize("query", [fitting.kmeans_label_points, fitting.mllib_labels])
def test_fitted_labels_match_nearest_cluster_mean(
    spark, folder, numbered_points, points, query
):
    labeled_points = np.array(rows(query(spark, folder)))
    assert (labeled_points[:, :-1] == numbered_points).all()
    cluster_means = np.array(
        [points[labeled_points[:, -1] == cluster].mean(axis=0) for cluster in range(8)]
    )
    assert (
        helpers.nearest(points, cluster_means)[0] == labeled_points[:, -1]
    ).mean() >= 0.98


def test_mllib_centers(spark, folder, points):
    assert_converged(points, collect_matrix(fitting.mllib_centers(spark, folder)))


@pytest.mark.parametrize("query", [fitting.quick_centers_job, fitting.sampled_centers])
@pytest.mark.parametrize("folder", ["data_dir"], indirect=True)
def test_centers_fitted_on_sample_generalize_to_full_dataset(
    spark, folder, points, query
):
    result_df = query(spark, folder)
    assert result_df.count() == 8
    assert (
        get_single_value(result_df, "sample_points")
        == samples.training_sample(spark, folder).count()
    )
    assert_converged(points, collect_matrix(result_df), gain=0.05)


def test_sample_fit_quality(spark, folder, points):
    result_df = fitting.sample_fit_quality(spark, folder)
    full_fit_df = result_df.where("fit = 'full'")
    sample_fit_df = result_df.where("fit = 'sample'")
    assert_converged(points, collect_matrix(full_fit_df), counts(full_fit_df))
    for fit_df, other_df in (
        (full_fit_df, sample_fit_df),
        (sample_fit_df, full_fit_df),
    ):
        assert (
            counts(fit_df)
            == np.bincount(helpers.nearest(points, collect_matrix(fit_df))[0]).tolist()
        )
        assert collect_matrix(fit_df, ["gap"]).ravel() == pytest.approx(
            np.sqrt(
                helpers.nearest(collect_matrix(fit_df), collect_matrix(other_df))[1]
            )
        )


@pytest.mark.parametrize("folder", ["odd_dir"], indirect=True)
def test_sweep_returns_and_scores_every_model(spark, folder, points):
    result_df = fitting.kmeans_sweep_models(spark, folder)
    scores = {}
    for k in SWEEP_KS:
        model_df = result_df.where(f"k = {k}")
        assert len(collect_matrix(model_df)) == k
        assert_converged(points, collect_matrix(model_df), counts(model_df))
        scores[k] = helpers.silhouettes(
            points, helpers.nearest(points, collect_matrix(model_df))[0]
        ).mean()
        assert get_single_value(model_df, "silhouette") == pytest.approx(
            scores[k], abs=1e-9
        )
    assert get_single_value(result_df.where("is_best"), "k") == max(
        scores, key=scores.get
    )
    assert dict(fitting.sweep_scores(spark, folder).collect()) == pytest.approx(
        scores, abs=1e-9
    )


def test_cluster_report_describes_best_model(spark, folder, points):
    result_df = fitting.cluster_report_job(spark, folder)
    centers = collect_matrix(result_df)
    assert_converged(points, centers, counts(result_df))
    assert collect_matrix(
        result_df, [f"mean_{name}" for name in FEATURES]
    ) == pytest.approx(helpers.means(points, centers))
    assert (
        get_single_value(result_df, "best_k"),
        get_single_value(result_df, "total_points"),
    ) == (len(centers), len(points))
    assert get_single_value(result_df, "silhouette") == pytest.approx(
        max(score for _, score in fitting.sweep_scores(spark, folder).collect())
    )


def test_clip_to_report_flow(spark, folder):
    cleaned = sql_matrix(f"SELECT {COLUMNS} FROM ({cleaners_sql.CLIPPED_ROWS})", folder)
    points = (
        ((cleaned - cleaned.mean(axis=0)) / cleaned.std(axis=0))
        .astype(np.float32)
        .astype(float)
    )
    result_df = fitting.clip_to_report_flow(spark, folder)
    assert_converged(points, collect_matrix(result_df), counts(result_df))
    assert (
        get_single_value(result_df, "best_k"),
        get_single_value(result_df, "total_points"),
    ) == (result_df.count(), len(points))


def test_impute_to_clusters_flow(spark, folder):
    points = sql_matrix(
        f"SELECT {expand_per_column('@_scaled', MEASURES)} FROM ({cleaners_sql.IMPUTED_ROWS})",
        folder,
    )
    result_df = fitting.impute_to_clusters_flow(spark, folder)
    assert result_df.count() == 8
    assert_converged(points, collect_matrix(result_df, MEASURES), counts(result_df))
