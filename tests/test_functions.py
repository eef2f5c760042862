"""Test SQL string helpers, text expressions and NumPy kernels."""

import math
import random
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from climasift.frames import create_local_dataframe, select, with_columns
from climasift.functions import kernels, naming, numeric, sql, text
from tests import helpers


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        None,
        -3,
        2**62,
        0.1,
        -1e-300,
        5e-324,
        math.inf,
        -math.inf,
        date(2020, 2, 29),
        "it's \\n \n ${env:HOME} é",
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_quotes_column_names_with_special_characters(spark):
    name = "Elevation m.a.s.l. `raw`"
    df = with_columns(spark.range(1).toDF(name), {name: f"{sql.quote(name)} + 1"})
    assert select(df, [name]).first().asDict() == {name: 1}


def test_clamp_preserves_nulls(spark):
    assert evaluate(
        spark, numeric.clamp("v", (0, 60)), [None, -1.0, 5.0, 61.0], "double"
    ) == [None, 0, 5, 60]


def test_floor_to_handles_negatives_and_huge_values(spark):
    values = [-5.0, -1e-20, -0.0, 4.99, 7.5, 5 * 2.0**100]
    assert evaluate(spark, numeric.floor_to("v", 5), values, "double") == [
        -5,
        -5,
        0,
        0,
        5,
        5 * 2.0**100,
    ]


def test_numeric_parsing_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {"7": 7, "+7.": 7, "-.5": -0.5, " 1E-3\t": 0.001}
    invalid_inputs = [
        None,
        "",
        ".",
        "1f",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
        "1 2",
        "٣",
        "1\x0b",
    ]
    actual = evaluate(
        spark,
        numeric.present_or_null(text.parse_double("v")),
        [*valid_cases, *invalid_inputs],
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_detects_most_frequent_delimiter_and_breaks_ties_by_priority(spark):
    headers = {
        "a": ",",
        "a;b,c": ",",
        "a|b\tc;d": ";",
        "a|b\tc": "\t",
        "a|b|c,d": "|",
        None: None,
    }
    assert evaluate(spark, text.detect_delimiter("v"), headers) == list(
        headers.values()
    )


def test_split_fields_matches_reference_parser(spark):
    def parse_line(line, delimiter):
        fields, in_quotes = [""], False
        for character in line:
            if character == '"':
                in_quotes = not in_quotes
            elif character == delimiter and not in_quotes:
                fields.append("")
            else:
                fields[-1] += character
        return fields

    rng = random.Random(0)
    cases = [
        (
            "".join(rng.choices('ab ,;\t|""\\$é', k=rng.randrange(14))),
            rng.choice(",;\t|"),
        )
        for _ in range(2000)
    ]
    cases.append(('"a,b"x,' * 50_000 + '""' * 50_000, ","))
    actual_df = create_local_dataframe(
        spark, cases, "line string, mark string"
    ).selectExpr(text.split_fields("line", "mark"))
    assert [row[0] for row in actual_df.collect()] == [
        parse_line(*case) for case in cases
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            naming.SIMPLE,
            ["max_temperature", "wind_(m/s)", "humidity_%", "höhe__a", "!!"],
        ),
        (naming.SNAKE, ["max_temperature", "wind_m_s", "humidity", "h_he_a", ""]),
        (
            naming.SAFE,
            ["max_temperature", "wind_m_per_s", "humidity_pct", "h_he_a", ""],
        ),
    ],
)
def test_naming_rules_agree_in_python_and_sql(spark, rule, expected):
    headers = ["Max Temperature", "Wind (m/s)", "Humidity %", "HÖHE__a", "!!"]
    assert (
        [rule(header) for header in headers]
        == evaluate(spark, rule.sql("v"), headers)
        == expected
    )


def grid_points(max_points):
    return arrays(
        float,
        st.tuples(st.integers(1, max_points), st.just(3)),
        elements=st.integers(-3, 3),
    )


@settings(deadline=None, database=None)
@given(grid_points(40), grid_points(6), st.sampled_from([0.0, 1e9]))
def test_nearest_is_exact_on_ties_and_far_from_the_origin(points, centers, offset):
    membership, distances = kernels.nearest((points + offset).T, centers + offset)
    labels, expected_distances = helpers.nearest(points, centers)
    assert (membership == np.eye(len(centers))[labels].T).all()
    assert (distances == expected_distances).all()


def test_merged_partition_samples_match_global_sample():
    block = np.random.default_rng(0).normal(size=(2, 300)).repeat(3, axis=1)
    weights = np.maximum(block[0], 0)
    partition_samples = [
        kernels.weighted_sample(block[:, part], weights[part], 10, seed=5)
        for part in (slice(400), slice(400, None))
    ]
    global_sample = kernels.weighted_sample(block, weights, 10, seed=5)
    assert (kernels.lowest_tickets(*partition_samples, size=10) == global_sample).all()
    assert len(np.unique(global_sample, axis=0)) == 10
    assert (global_sample[:, 1] > 0).all()


def test_hash_to_uniform_ignores_rounding_error():
    block = np.array([[0.1, 1.0, -3.7], [2.5, 1 / 3, 1e-5]])
    assert (
        kernels.hash_to_uniform(block, 1)
        == kernels.hash_to_uniform(np.nextafter(block, 0), 1)
    ).all()


def test_sampling_probability_is_proportional_to_weight():
    block = np.array([[1.0, 2.0]])
    weights = np.array([1.0, 3.0])
    samples = [
        kernels.weighted_sample(block, weights, 1, seed)[0, 1] for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(1.75, abs=0.04)
