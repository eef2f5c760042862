"""Test physical plan properties that determine performance at scale but go unnoticed on small datasets."""

import re

import pytest

from climasift.functions import naming
from climasift.operators import assignment
from climasift.operators.assignment import MAX_UNROLLED_TERMS, assign_nearest
from climasift.operators.centers import Centers
from climasift.operators.lookup import BROADCAST_LIMIT_SETTING
from climasift.plans import clip, regimes
from climasift.presets import FEATURES
from climasift.queries import (
    cleaners,
    evaluation,
    inputs,
    landing,
    profiling,
    samples,
    scoring,
)
from climasift.queries.cleaners_sql import CLIPPED_ROWS
from climasift.queries.landing_sql import TOLERANTLY_LOADED_ROWS
from climasift.sources.delimited import CsvFiles
from climasift.streaming.feed import score_dated_messages
from tests.compare import assert_matches_sql
from tests.helpers import rows, write_files

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
JIT_LIMIT = 8000


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange", get_physical_plan(df)))


def max_codegen_method_size(df):
    debug = df.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def scored_messages(spark, data_dir):
    return score_dated_messages(
        inputs.feed(spark, data_dir), inputs.regime_model(spark, data_dir)
    )


def quarantined_messages(spark, data_dir):
    labeled_df = regimes.label_messages(
        inputs.feed(spark, data_dir), inputs.regime_model(spark, data_dir)
    )
    return labeled_df.where("status != 'scored'")


def largest_unrolled_model(spark, data_dir):
    vectors = [
        [i + j / 10 for j in range(len(FEATURES))]
        for i in range(MAX_UNROLLED_TERMS // len(FEATURES))
    ]
    return assign_nearest(
        inputs.points(spark, data_dir), Centers.numbered(FEATURES, vectors)
    ).where("cluster = 1")


SHUFFLE_FREE_QUERIES = [
    landing.parsed_csv_lines,
    landing.parsed_point_lines,
    cleaners.clipped_rows,
    cleaners.zfiltered_rows,
    cleaners.zscore_outlier_values,
    profiling.trim_quantiles,
    samples.training_sample,
    evaluation.assign_nearest,
    scored_messages,
    quarantined_messages,
    largest_unrolled_model,
]


@pytest.mark.parametrize("query", SHUFFLE_FREE_QUERIES)
def test_narrow_transformations_avoid_shuffles_and_python_udfs(spark, odd_dir, query):
    df = query(spark, odd_dir)
    assert count_shuffles(df) == 0
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(df))


@pytest.mark.parametrize(
    "query",
    [
        *SHUFFLE_FREE_QUERIES,
        scoring.site_regimes,
        scoring.cluster_map_grid,
        evaluation.model_crosstab,
    ],
)
def test_codegen_methods_stay_under_jit_limit(spark, odd_dir, configure, query):
    configure("spark.sql.adaptive.enabled", "false")
    assert 0 < max_codegen_method_size(query(spark, odd_dir)) < JIT_LIMIT


def test_scans_prune_unused_columns(spark, odd_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    assert "struct<source_file:string,relative_humidity:double>" in get_physical_plan(
        profiling.humidity_units_approx(spark, odd_dir)
    )
    for query in (
        scoring.site_regimes,
        cleaners.zfilter_rejection_counts,
        cleaners.zscore_outlier_values,
    ):
        assert not re.search(
            "remark|solar|obs_date", get_physical_plan(query(spark, odd_dir))
        )


def test_downstream_filters_do_not_duplicate_split_expression(spark, odd_dir):
    assert (
        get_physical_plan(
            landing.parsed_point_lines(spark, odd_dir).where(
                "wind > 0 AND latitude < 1"
            )
        ).count("split(")
        == 1
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(evaluation.cluster_extreme_points(spark, odd_dir)),
    )


def test_results_match_sql_when_per_file_lookups_exceed_broadcast_limit(
    spark, odd_dir, configure
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert_matches_sql(
        landing.tolerantly_loaded_rows(spark, odd_dir), TOLERANTLY_LOADED_ROWS, odd_dir
    )
    reused_df = clip.clean_clip(
        inputs.archive(spark, odd_dir), "source_file", reused=True
    )
    assert count_shuffles(reused_df) == 0
    assert_matches_sql(reused_df.select("row_id", *FEATURES), CLIPPED_ROWS, odd_dir)


def test_csv_directory_is_parsed_in_one_scan_with_codegen(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    files = CsvFiles.from_folder(spark, write_files(tmp_path, {"a.csv": "wind\n1\n"}))
    parsed_df = files.unnumbered_pass(FEATURES, naming.SNAKE)
    assert (
        count_shuffles(parsed_df),
        get_physical_plan(parsed_df).count("FileScan text"),
    ) == (0, 1)
    assert not re.search("Python|Arrow|Sort", get_physical_plan(parsed_df))
    assert max_codegen_method_size(parsed_df) < JIT_LIMIT
    assert "FileScan text" not in get_physical_plan(files.rows(FEATURES))


def test_unrolled_and_kernel_assignment_match_exactly(spark, data_dir, monkeypatch):
    unrolled_rows = rows(
        largest_unrolled_model(spark, data_dir), "point_id", "squared_distance"
    )
    monkeypatch.setattr(assignment, "MAX_UNROLLED_TERMS", 0)
    kernel_df = largest_unrolled_model(spark, data_dir)
    assert "Python" in get_physical_plan(kernel_df)
    assert rows(kernel_df, "point_id", "squared_distance") == unrolled_rows != []
