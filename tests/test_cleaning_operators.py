"""Tests for the column, cleaning, statistics, quantile, unit, lookup and sampling operators on small synthetic inputs."""

import math
from dataclasses import astuple

import numpy as np
import pytest

from climasift.frames import aggregate, create_local_dataframe
from climasift.functions import naming
from climasift.operators import (
    cleaning,
    columns,
    imputation,
    quantiles,
    sampling,
    scaling,
    statistics,
    trimming,
    units,
)
from climasift.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from tests.helpers import rows


def column(spark, values, data_type="double"):
    return create_local_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    )


def make_grouped_df(spark, groups):
    pairs = [(name, value) for name, values in groups.items() for value in values]
    return create_local_dataframe(spark, pairs, "source string, x double").repartition(
        4
    )


def test_normalize_names_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="wind"):
        columns.normalize_names(
            spark.range(1).selectExpr("1 AS `Wind `", "2 AS `(wind)`"), naming.SNAKE
        )


def test_missing_features_error_lists_available_columns(spark):
    with pytest.raises(
        ValueError, match=r"Missing features \['y'\]; available columns are \['x'\]"
    ):
        columns.require_features(column(spark, [1.0]), ["x", "y"])
    assert columns.select_features(column(spark, [1.0]), ["y"]).count() == 0


def test_cleaning_steps_skip_missing_columns(spark):
    df = column(spark, [1.0])
    cleaned_df = (
        df.transform(cleaning.replace_sentinels, ["y"], [1])
        .transform(cleaning.drop_incomplete, ["y"])
        .transform(cleaning.filter_ordered_pair, "y", "x")
        .transform(cleaning.clip_bounds, {"y": (5, 6)})
        .transform(cleaning.log1p_columns, ["y"])
        .transform(cleaning.add_midpoint, "x", "y", "middle")
        .transform(cleaning.filter_zscore, ["y"], 0.5)
    )
    assert rows(cleaned_df) == rows(df)


def test_zscore_threshold_is_inclusive(spark):
    assert rows(
        cleaning.filter_zscore(column(spark, [5.0, -5.0, 5.01, None]), ["x"], 5.0)
    ) == [(None,), (-5,), (5,)]


def test_mean_imputation_does_not_truncate_integer_columns(spark):
    imputed_df = imputation.impute_mean(
        column(spark, [1, 2, None], "int"), ["x"], "filled"
    )
    assert rows(imputed_df) == [(1, 0), (1.5, 1), (2, 0)]
    assert rows(imputation.impute_mean(column(spark, [None]), ["x"], "filled")) == [
        (None, 0)
    ]


def test_population_and_sample_scaling(spark):
    df = column(spark, [1.0, 2.0, 3.0])
    assert rows(scaling.zscore(df, statistics.feature_stats(df, ["x"])))[
        2
    ] == pytest.approx((math.sqrt(1.5),))
    scaled = scaling.standard_scale(df, ["x"]).orderBy("x").first()
    assert (
        scaled.x_scaled,
        scaled.features_raw[0],
        scaled.features[0],
    ) == pytest.approx((-1, 1, -1))


def test_constant_column_scales_to_exactly_zero(spark):
    df = column(spark, [0.1] * 77).repartition(7)
    stats = statistics.feature_stats(df, ["x"])
    assert (
        statistics.replace_zero_std(stats)["x"].std,
        statistics.with_std_floor(stats, 1e-8)["x"].std,
    ) == (1, 1e-8)
    assert set(rows(scaling.zscore(df, statistics.with_std_floor(stats, 1e-8)))) == {
        (0,)
    }
    assert set(rows(scaling.standard_scale(df, ["x"]), "x_scaled")) == {(0,)}


def test_standard_scale_skips_or_raises_on_invalid_rows(spark):
    df = column(spark, [1.0, None, math.nan])
    assert rows(
        scaling.standard_scale(df, ["x"], on_invalid="skip"), "x", "x_scaled"
    ) == [(1, 0)]
    with pytest.raises(Exception, match="Invalid feature values"):
        scaling.standard_scale(df, ["x"], on_invalid="error")


def test_merged_stats_are_numerically_stable_for_large_values(spark):
    batches = {"a": [1e9 + 1, 1e9 + 2], "b": [1e9 + 4], "c": [1e9, 1e9 + 8, 1e9 + 3]}
    all_values = np.concatenate(list(batches.values()))
    expected = (6, all_values.mean(), all_values.std(), 1e9, 1e9 + 8)
    merged = {}
    for values in batches.values():
        merged = statistics.merge_stats(
            merged, statistics.feature_stats(column(spark, values), ["x"])
        )
    cumulative_df = statistics.cumulative_stats(
        statistics.summarize(make_grouped_df(spark, batches), ["x"], ["source"]),
        "source",
    )
    assert astuple(merged["x"]) == pytest.approx(expected, rel=1e-7)
    assert rows(cumulative_df)[-1][2:] == pytest.approx(expected, rel=1e-7)


def make_edge_case_samples():
    rng = np.random.default_rng(0)
    return {
        "normal": rng.normal(size=3000).tolist(),
        "narrow": (1000 + rng.random(2000) * 1e-9).tolist(),
        "ties": [0.0] * 1500
        + [-0.0] * 500
        + rng.integers(-3, 3, 100).astype(float).tolist(),
        "vast": (
            rng.choice([-1, 1], 500) * 10.0 ** rng.uniform(-300, 300, 500)
        ).tolist(),
        "hundred": [float(i) for i in range(1, 101)],
        "one": [4.0],
    }


@pytest.mark.parametrize("name", make_edge_case_samples())
@pytest.mark.parametrize("buckets", [64, quantiles.FINE_BUCKETS])
def test_exact_quantiles_match_full_sort(spark, name, buckets):
    values = np.sort(make_edge_case_samples()[name])
    percentiles = (0, 1, 7, 50, 99, 100)
    df = column(spark, [*values.tolist(), None, math.nan, math.inf]).repartition(4)
    actual = quantiles.exact_quantiles(
        df, ["x"], [p / 100 for p in percentiles], buckets=buckets
    )["x"]
    for value_range, percentile in zip(actual, percentiles, strict=True):
        value = values[max(-(-percentile * len(values) // 100), 1) - 1]
        assert astuple(value_range) == (
            value,
            value,
            (values == value).sum(),
            (values < value).sum(),
            (values > value).sum(),
        )


def test_exact_quantiles_tolerate_incorrect_hints(spark):
    hints = {
        "x": [
            quantiles.ValueRange(70.0, 80.0, 5, 0, 0),
            quantiles.ValueRange(75.0, 500.0, 10**9, 0, 0),
        ]
    }
    actual = quantiles.exact_quantiles(
        column(spark, make_edge_case_samples()["hundred"]), ["x"], [0.1, 0.9], hints
    )["x"]
    assert [value_range.low for value_range in actual] == [10, 90]


@pytest.mark.parametrize(("probability", "broadcast_limit"), [(0.99, 2**20), (0.5, 0)])
def test_percentile_by_group_matches_numpy(
    spark, configure, probability, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    groups = make_edge_case_samples() | {None: [1.0, 2.0]}
    df = make_grouped_df(
        spark,
        {name: [*values, None, math.nan] for name, values in groups.items()}
        | {"void": [None]},
    )
    actual = {
        row.source: row[1:]
        for row in quantiles.percentile_by_group(
            df, "x", "source", probability, 64
        ).collect()
    }
    assert actual.pop("void") == (0, None)
    assert actual == {
        name: (
            len(values),
            pytest.approx(np.quantile(values, probability), rel=1e-15, abs=0),
        )
        for name, values in groups.items()
    }


@pytest.mark.parametrize("rank_error", [None, 1e-4])
def test_trims_are_fitted_sequentially_on_remaining_rows(spark, rank_error):
    df = spark.range(1, 101).selectExpr(
        "id AS x", "double(NULL) AS void", "double(id) AS y"
    )
    trims = trimming.fit_trims(df, ["x", "void", "y"], (0.1, 0.9), rank_error)
    assert [astuple(trim) for trim in trims] == [
        ("x", 10, 90, 100, 19),
        ("void", None, None, 81, 0),
        ("y", 18, 82, 81, 16),
    ]
    assert trimming.apply_trims(df, trims).count() == 65


def test_no_rows_are_trimmed_when_rank_error_exceeds_tail_fraction(spark):
    (trim,) = trimming.fit_trims(spark.range(1000), ["id"], rank_error=0.05)
    assert (trim.low, trim.high, trim.rows_removed) == (0, 999, 0)


def test_percent_detection_matches_interpolated_percentile(spark):
    rng = np.random.default_rng(1)
    groups = {
        f"{n_low}+{n_high}+{high_value}": [
            *rng.choice([0.2, 1.4, 1.5], n_low).tolist(),
            *[high_value] * n_high,
        ]
        for n_low in (0, 1, 50, 99, 100, 101, 199, 200)
        for n_high in range(4)
        for high_value in (1.51, 3.0, 90.0)
        if n_low + n_high
    }
    actual = rows(
        units.detect_percent(make_grouped_df(spark, groups), "x", "source"),
        "source",
        "is_percent",
    )
    assert dict(actual) == {
        name: np.quantile(values, 0.99) > 1.5 for name, values in groups.items()
    }


def test_shuffle_lookup_splits_hot_key_across_partitions_and_matches_broadcast_join(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 6000, 1, 16).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 90) END AS k",
    )
    lookup = Lookup.of(aggregate(df, ["k"], {"n": "count(*)"}), "k", "n").where(
        "NOT k <=> '1'"
    )
    broadcast_rows = rows(lookup.join(df, {"size": "n"}))
    configure(BROADCAST_LIMIT_SETTING, 0)
    shuffle_df = lookup.join(df, {"size": "n"})
    assert rows(shuffle_df) == broadcast_rows
    assert len(broadcast_rows) == df.where("NOT k <=> '1'").count()
    assert (
        len(
            {
                partition_id
                for k, partition_id in shuffle_df.selectExpr(
                    "k", "spark_partition_id()"
                ).collect()
                if k == "hot"
            }
        )
        > 1
    )


def test_samples_do_not_depend_on_order_or_partitioning(spark):
    ordered_df = spark.range(0, 20_000, 1, 1)
    shuffled_df = spark.range(20_000).repartition(7)
    for sample_fn in (
        lambda df: sampling.sample_rows(df, 0.1, "id"),
        lambda df: sampling.sample_n(df, 500, "id"),
    ):
        assert rows(sample_fn(ordered_df)) == rows(sample_fn(shuffled_df))
    assert rows(sampling.sample_n(ordered_df, 5, "id", seed=1)) != rows(
        sampling.sample_n(ordered_df, 5, "id", seed=2)
    )


@pytest.mark.parametrize("size", [0, 1, 999, 1000, 1001])
def test_sample_n_returns_requested_size_up_to_row_count(spark, size):
    assert sampling.sample_n(spark.range(1000), size, "id").distinct().count() == min(
        size, 1000
    )


def test_capped_sample_is_uniform_across_input(spark):
    sampled_ids = np.array(
        rows(sampling.capped_sample(spark.range(200_000), 0.5, 4000, "id"))
    ).ravel()
    assert len(sampled_ids) == 4000
    assert np.abs(np.bincount(sampled_ids // 20_000) - 400).max() < 80
