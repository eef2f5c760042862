"""Test the batch jobs end to end, mostly through the CLI. All readings are synthetic."""

import json
import logging
import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from climasift.cli import main
from climasift.frames import create_local_dataframe, uniform_schema
from climasift.operators import lloyd, seeding, trimming
from climasift.plans import clip, impute, report, training, zfilter
from climasift.plans.regimes import RegimeModel
from climasift.presets import FEATURES, MEASURES
from climasift.sources import model_files
from climasift.sources.tables import load_table, table_path
from tests import helpers
from tests.helpers import read_csv_folder, rows, write_files
from tests.made_up_tables import HEADER, make_reading

BASE_READING = dict(
    zip(FEATURES, (105.75, 21.0, 12.0, 30.0, 20.0, 3.0, 1.0, 80.0), strict=True)
)
DROPPED = None


@pytest.fixture
def run(spark, caplog):
    caplog.set_level(logging.INFO, "climasift")
    return lambda *args: main([str(arg) for arg in args])


def to_csv_text(readings, header=HEADER, mark=","):
    return "".join(mark.join(map(str, row)) + "\n" for row in [header, *readings])


def make_readings(count, seed=0, percent=False):
    rng = random.Random(seed)
    return [make_reading(rng, percent) for _ in range(count)]


def read_final_clusters(output_dir):
    return [
        json.loads(line)
        for line in (output_dir / "final" / "centers.jsonl").read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("change", "clipped", "zfiltered"),
    [
        (
            {},
            {"wind": math.log(2), "relative_humidity": 0.8},
            {"precipitation": math.log(4), "relative_humidity": 80},
        ),
        ({"wind": -9999}, DROPPED, DROPPED),
        ({"wind": -999}, DROPPED, {"wind": 0}),
        ({"longitude": -99}, DROPPED, {"longitude": -99}),
        ({"longitude": 200}, {"longitude": 180}, {"longitude": 180}),
        ({"min_temperature": 30}, {"min_temperature": 30}, {"min_temperature": 30}),
        (
            {"max_temperature": 75, "min_temperature": 65},
            {"min_temperature": 60},
            {"min_temperature": 60},
        ),
        (
            {"max_temperature": 65, "min_temperature": 75},
            {"min_temperature": 60},
            DROPPED,
        ),
        ({"relative_humidity": -9999}, DROPPED, DROPPED),
    ],
)
def test_cleaners_handle_sentinel_and_out_of_range_values(
    spark, change, clipped, zfiltered
):
    readings = [
        ("f.csv", i, *map(float, row.values()))
        for i, row in enumerate([BASE_READING | change, BASE_READING, BASE_READING])
    ]
    df = create_local_dataframe(
        spark, readings, f"source string, id int, {uniform_schema(FEATURES, 'double')}"
    )
    for cleaned_df, expected in (
        (clip.clean_clip(df, "source"), clipped),
        (zfilter.select_valid_rows(df), zfiltered),
    ):
        actual = cleaned_df.where("id = 0").first()
        assert (actual and {name: actual[name] for name in expected}) == (
            expected and pytest.approx(expected)
        )


def test_inspection_explains_why_a_file_would_be_skipped(run, tmp_path):
    run(
        "inspect",
        write_files(tmp_path / "in", {"sub/a.csv": "Wind;Wind (m/s)\n1;2\n1,5;3\n"}),
        tmp_path,
    )
    assert [row["delimiter"] for row in read_csv_folder(tmp_path / "dialects")] == [
        "semicolon"
    ]
    assert {row["safe_name"] for row in read_csv_folder(tmp_path / "header_names")} == {
        "wind",
        "wind_m_per_s",
    }
    assert [row["is_valid"] for row in read_csv_folder(tmp_path / "schema_check")] == [
        "false"
    ]
    types = {
        row["raw_name"]: row["inferred_type"]
        for row in read_csv_folder(tmp_path / "inferred_types")
    }
    assert types == {"Wind": "string", "Wind (m/s)": "bigint"}
    assert pq.read_table(tmp_path / "quarantine")["line_text"].to_pylist() == ["1,5;3"]


def test_impute_job_on_raw_headers_without_ids(run, tmp_path, caplog):
    readings = [
        (30, 20, 1, "a"),
        (30, 20, 1, "a"),
        (10, 20, 9, "b"),
        (-9999, 5, 9, "c"),
        (20, 10, -9999, "d"),
        (10, 0, 2, ""),
    ]
    write_files(
        tmp_path / "in",
        {
            "a.csv": to_csv_text(
                readings, ["Max Temperature", "Min Temperature", "Wind", "Note"]
            )
        },
    )
    for _ in range(2):
        run("clean-impute", tmp_path / "in", tmp_path / "out")

    cleaned_rows = sorted(
        read_csv_folder(tmp_path / "out" / "clean_data"),
        key=lambda row: row["max_temperature"],
    )
    assert [(row["wind"], row["avg_temp"], row["note"]) for row in cleaned_rows] == [
        ("2.0", "5.0", ""),
        ("1.5", "15.0", "d"),
        ("1.0", "25.0", "a"),
    ]
    assert [float(row["wind_scaled"]) for row in cleaned_rows] == pytest.approx(
        [1, 0, -1]
    )
    assert "precipitation_scaled" not in cleaned_rows[0]
    assert [
        list(row.values()) for row in read_csv_folder(tmp_path / "out" / "etl_report")
    ] == [
        ["fill_missing", "wind", "1", "1.5", "", "", ""],
        ["outlier_filter", "max_temperature", "", "", "10.0", "30.0", "0"],
        ["outlier_filter", "min_temperature", "", "", "0.0", "20.0", "0"],
        ["outlier_filter", "wind", "", "", "1.0", "2.0", "0"],
    ]
    assert "Read 6 rows of 4 columns" in caplog.text
    assert "'final_rows': 3, 'removed_rows': 3" in caplog.text


def test_all_null_measure_stays_null_and_drops_no_rows(spark):
    df = spark.range(5).selectExpr(
        "id AS row_id",
        "id AS max_temperature",
        "0 AS min_temperature",
        "string(NULL) AS wind",
    )
    result = impute.clean_impute(df)
    assert (
        rows(result.rows, "wind", "wind_scaled", "min_temperature_scaled")
        == [(None, None, 0)] * 5
    )
    assert rows(result.audit().where("column_name = 'wind'")) == [
        ("outlier_filter", "wind", None, None, None, None, 0)
    ]


def test_imputation_report_does_not_compute_trim_bounds(spark, odd_dir, monkeypatch):
    monkeypatch.delattr(trimming, "fit_trims")
    assert (
        impute.clean_impute(load_table(spark, odd_dir, "observations"))
        .imputation_report()
        .count()
        > 0
    )


def test_clip_job_output_supports_parquet_training_and_scoring(run, tmp_path, odd_dir):
    files = {
        "fractions.csv": to_csv_text(make_readings(300)),
        "percent.csv": to_csv_text(make_readings(200, 1, percent=True), mark=";"),
        "broken.csv": to_csv_text([["abc"] * 8, *make_readings(5)]),
        "sub/ignored.csv": to_csv_text(make_readings(5)),
    }
    cleaned_dir = tmp_path / "cleaned"
    model_dir = tmp_path / "model"
    run("clean-clip", write_files(tmp_path / "in", files), cleaned_dir)
    statuses = {
        row["file_path"]: row["status"]
        for row in read_csv_folder(cleaned_dir / "file_report")
    }
    assert statuses == {
        "fractions.csv": "loaded",
        "percent.csv": "loaded",
        "broken.csv": "junk",
    }
    stats = json.loads((cleaned_dir / "feature_stats.json").read_text())
    unscaled = pq.read_table(cleaned_dir / "cleaned")
    zscores = pq.read_table(cleaned_dir / "zscores")
    assert stats["relative_humidity"]["max"] <= 1
    for name in FEATURES:
        assert (unscaled[name].type, stats[name]["count"]) == (pa.float32(), 500)
        assert np.mean(unscaled[name].to_pylist()) == pytest.approx(stats[name]["mean"])
        assert (
            np.mean(zscores[name].to_pylist()),
            np.std(zscores[name].to_pylist()),
        ) == pytest.approx((0, 1), abs=1e-6)

    run("report", cleaned_dir / "zscores" / "*.parquet", model_dir, "--ks", 1, 2, 3)
    scores = read_csv_folder(model_dir / "silhouette_per_k")
    assert [(row["k"], bool(row["silhouette"])) for row in scores] == [
        ("1", False),
        ("2", True),
        ("3", True),
    ]
    best_k = int(max(scores[1:], key=lambda row: float(row["silhouette"]))["k"])
    for table in ("cluster_counts", "cluster_centers", "cluster_feature_means"):
        assert [
            int(row["cluster"]) for row in read_csv_folder(model_dir / table)
        ] == list(range(best_k))
    assert (
        sum(int(row["count"]) for row in read_csv_folder(model_dir / "cluster_counts"))
        == 500
    )
    assert (
        next((model_dir / "lonlat_sample").glob("*.csv"))
        .read_text()
        .startswith("longitude,latitude,cluster\n")
    )

    run("quick-centers", cleaned_dir / "zscores", model_dir)
    centers = json.loads((model_dir / "centers_k8.json").read_text())
    assert [list(center) for center in centers] == [["cluster", *FEATURES]] * 8

    options = (
        "--centers",
        model_dir / "centers_k8.json",
        "--stats",
        cleaned_dir / "feature_stats.json",
    )
    run("score", table_path(odd_dir, "observations"), tmp_path / "scored", *options)
    assert set(
        pq.read_table(tmp_path / "scored" / "labels")["cluster"].to_pylist()
    ) <= set(range(8))


def test_zfilter_job_output_supports_text_training(run, tmp_path, caplog):
    valid_rows = make_readings(200)
    invalid_rows = [
        [0, 0, 0, 10, 20, 0, 1, 0.5],
        [0, 0, "", 20, 10, 0, 1, 0.5],
        [*valid_rows[0], "extra"],
        [0, 0, 1e6, 20, 10, 0, 1, 0.5],
    ]
    files = {
        "a.csv": to_csv_text(valid_rows[:150] + invalid_rows),
        "sub/a.csv": to_csv_text(valid_rows[150:]),
        "tabs.csv": to_csv_text(valid_rows, mark="\t"),
    }
    cleaned_dir = tmp_path / "cleaned"
    run("clean-zfilter", write_files(tmp_path / "in", files), cleaned_dir)
    assert (
        "Of 204 lines, cleaning removed 3 (1 with inverted temperatures) and the z limit 1 more"
        in caplog.text
    )
    partitions = [
        read_csv_folder(path)
        for path in sorted((cleaned_dir / "zscores").glob("output=*"))
    ]
    assert [len(partition) for partition in partitions] == [150, 50]
    assert (
        json.loads((cleaned_dir / "_stats" / "run_report.json").read_text())[
            "files_with_other_delimiter"
        ]
        == 1
    )
    mean_lines = (cleaned_dir / "_stats" / "mean.csv").read_text().splitlines()
    assert [line.split(",")[0] for line in mean_lines] == ["", *FEATURES]

    run("train-text", cleaned_dir, tmp_path / "model", "--k", 3, "--max-iterations", 4)
    points = np.array(
        [list(row.values()) for partition in partitions for row in partition],
        dtype=float,
    )
    reference_centers, num_iterations = helpers.lloyd(points, points[:3], 4, 0.001)
    saved_centers = [
        line.split("\t")[1].split(",")
        for line in (tmp_path / "model" / "centers.txt").read_text().splitlines()
    ]
    assert np.array(saved_centers, dtype=float) == pytest.approx(reference_centers)
    final_clusters = read_final_clusters(tmp_path / "model")
    final_centers = np.array(
        [[cluster[name] for name in FEATURES] for cluster in final_clusters]
    )
    assert final_centers == pytest.approx(helpers.means(points, reference_centers))
    assert caplog.text.count("largest move") == num_iterations


def test_file_flow_initializes_centers_in_source_path_and_line_order(
    run, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    valid_rows = make_readings(300)
    nested_path = f"A{'/deep' * 60}/z.csv"
    files = {
        nested_path: to_csv_text(valid_rows[:2]),
        "_b.csv": to_csv_text(valid_rows[2:200]),
        "a.csv": to_csv_text(valid_rows[200:]),
    }
    run("file-flow", write_files(tmp_path / "in", files), tmp_path / "out", "--k", 4)

    points = np.array(valid_rows, dtype=float)
    points[:, 5:7] = np.log1p(points[:, 5:7])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    points = points[np.abs(points).max(axis=1) <= 5].astype(np.float32).astype(float)
    reference_centers, _ = helpers.lloyd(points, points[:4], 20, 0.001)
    final_centers = np.array(
        [
            [cluster[name] for name in FEATURES]
            for cluster in read_final_clusters(tmp_path / "out")
        ]
    )
    assert final_centers == pytest.approx(helpers.means(points, reference_centers))


def test_load_tree_reports_status_of_every_file(run, tmp_path):
    valid_rows = make_readings(3)
    files = {
        "_a/.good.csv": to_csv_text([*valid_rows, [-99] * 8], mark="|"),
        ".zero.csv": "",
        "long.csv": to_csv_text([*valid_rows, [1] * 9]),
        "twice.csv": to_csv_text(valid_rows) * 2,
    }
    landing_dir = write_files(tmp_path / "in", files)
    (tmp_path / "in" / "stray.csv").write_bytes(
        to_csv_text(valid_rows).encode() + b"\xff"
    )
    run("load-tree", landing_dir, tmp_path / "out")
    assert sorted(
        tuple(row.values())[:3]
        for row in read_csv_folder(tmp_path / "out" / "file_report")
    ) == [
        (".zero.csv", "no_rows", "0"),
        ("_a/.good.csv", "loaded", "3"),
        ("long.csv", "malformed", "0"),
        ("stray.csv", "unreadable", "0"),
        ("twice.csv", "malformed", "0"),
    ]
    assert (
        pq.read_table(tmp_path / "out" / "readings")
        .to_pandas()[list(FEATURES)]
        .values.tolist()
        == valid_rows
    )


def test_holdout_data_does_not_leak_into_training(run, spark, odd_dir, tmp_path):
    load_table(spark, odd_dir, "observations").where(
        "year(obs_date) < 2022"
    ).write.parquet(f"{tmp_path}/earlier")
    run("holdout", table_path(odd_dir, "observations"), tmp_path / "all")
    run("holdout", tmp_path / "earlier", tmp_path / "train")
    full_input_model, train_only_model = (
        RegimeModel.load(spark, f"{tmp_path}/{name}/model.json")
        for name in ("all", "train")
    )
    assert full_input_model.centers.vectors == pytest.approx(
        train_only_model.centers.vectors
    )
    assert {row["period"] for row in read_csv_folder(tmp_path / "all" / "fit")} == {
        "train",
        "test",
    }


def test_cleaners_without_csv_files(spark, tmp_path, caplog):
    landing_dir = write_files(tmp_path / "in", {"notes.txt": "nothing"})
    assert zfilter.run_zfilter_job(spark, landing_dir, str(tmp_path / "out")) is None
    assert "No CSV file" in caplog.text
    with pytest.raises(FileNotFoundError):
        clip.run_clip_job(spark, landing_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_parquet_trainers_sanitize_names_and_require_all_features_and_a_valid_k(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"Wind (m/s)": [1.0, 1.0], "Max Temperature": [2.0, 2.0]}),
        tmp_path / "a.parquet",
    )
    input_glob = f"{tmp_path}/*.parquet"
    output_dir = str(tmp_path / "out")
    with pytest.raises(
        ValueError,
        match=r"Missing features \['wind'\].*\['wind_m_per_s', 'max_temperature'\]",
    ):
        report.run_quick_centers_job(
            spark, input_glob, output_dir, ["max_temperature", "wind"]
        )
    with pytest.raises(ValueError, match="No k in"):
        report.run_report_job(spark, input_glob, output_dir, ["max_temperature"])


def test_random_init_is_reproducible_from_ranks(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(300, 2))
    files = {
        "_b.txt": to_csv_text(points[40:], "xy", " "),
        "A.txt": to_csv_text(points[:40], "xy", " "),
    }
    result = training.run_text_training_job(
        spark,
        write_files(tmp_path / "in", files),
        str(tmp_path / "out"),
        4,
        training.PRODUCTION_SETTINGS,
        " ",
        ["x", "y"],
        100,
    )
    assert max(result.start_ranks) <= 100
    reference_centers, _ = helpers.lloyd(
        points, points[np.array(result.start_ranks) - 1], 10, 0.02
    )
    assert result.summary.centers.vectors == pytest.approx(
        helpers.means(points, reference_centers)
    )


def test_resumed_run_skips_completed_iterations_and_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, monkeypatch, caplog
):
    points_df = load_table(spark, odd_dir, "feature_points")
    output_dir = tmp_path / "resumed"
    uninterrupted = training.cluster_lloyd(
        points_df, ["point_id"], str(tmp_path / "unbroken")
    )
    assert (
        training.cluster_lloyd(
            points_df, ["point_id"], str(output_dir), resumable=True, halt_after=2
        )
        is None
    )
    assert not (output_dir / "final").exists()
    (output_dir / "iterations" / "0000000003.json").write_text('{"features": ["longi')

    monkeypatch.delattr(seeding, "init_first_k")
    caplog.clear()
    with caplog.at_level(logging.INFO, lloyd.__name__):
        resumed = training.cluster_lloyd(
            points_df, ["point_id"], str(output_dir), resumable=True
        )
    assert (
        resumed.iterations
        == uninterrupted.iterations
        == 2 + caplog.text.count("largest move")
    )
    assert read_final_clusters(output_dir) == read_final_clusters(tmp_path / "unbroken")
    with pytest.raises(ValueError, match="another k"):
        training.cluster_lloyd(
            points_df, ["point_id"], str(output_dir), k=3, resumable=True
        )
    tighter_settings = replace(training.STRICT_SETTINGS, tolerance=1e-9)
    with pytest.raises(ValueError, match="another tolerance"):
        training.cluster_lloyd(
            points_df,
            ["point_id"],
            str(output_dir),
            settings=tighter_settings,
            resumable=True,
        )
    with pytest.raises(ValueError, match="another input"):
        training.cluster_lloyd(
            points_df.withColumn("wind", -points_df.wind),
            ["point_id"],
            str(output_dir),
            resumable=True,
        )


def test_retrained_model_is_saved_under_new_name(spark, odd_dir, tmp_path):
    old_centers = model_files.models_from_table(
        load_table(spark, odd_dir, "saved_centers"), FEATURES
    )["old8"]
    last_iteration = training.retrain_model(
        load_table(spark, odd_dir, "feature_points"), old_centers, "new8", str(tmp_path)
    )
    saved_models = model_files.models_from_table(
        spark.read.parquet(f"{tmp_path}/*"), FEATURES
    )
    assert {name: centers.rows() for name, centers in saved_models.items()} == {
        "new8": last_iteration.centers.rows()
    }


@pytest.mark.parametrize(
    ("kind", "outputs"),
    [
        (
            "zfilter-lloyd",
            [
                "zscores/_SUCCESS",
                "_stats/mean.csv",
                "_stats/std.csv",
                "centers.txt",
                "final/centers.jsonl",
            ],
        ),
        (
            "clip-report",
            [
                "cleaned/_SUCCESS",
                "zscores/_SUCCESS",
                "feature_stats.json",
                "report/lonlat_sample/_SUCCESS",
            ],
        ),
        (
            "impute-clusters",
            ["clean_data/_SUCCESS", "etl_report/_SUCCESS", "centers_k8.json"],
        ),
    ],
)
def test_flows_write_outputs_for_every_stage(run, odd_dir, tmp_path, kind, outputs):
    run("flow", table_path(odd_dir, "observations"), tmp_path, "--kind", kind)
    assert [name for name in outputs if not (tmp_path / name).exists()] == []
    if kind == "impute-clusters":
        assert list(json.loads((tmp_path / "centers_k8.json").read_text())[0]) == [
            "cluster",
            *MEASURES,
        ]
