"""Tests for file readers and writers. All file contents, including malformed ones, are synthetic."""

import gzip
import json
import tempfile
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from climasift import storage
from climasift.frames import create_local_dataframe
from climasift.operators.centers import Centers
from climasift.operators.lloyd import ClusterSummary
from climasift.operators.scaling import Scale
from climasift.operators.statistics import FeatureStats
from climasift.sources import inspection, model_files, sinks
from climasift.sources.delimited import CsvFiles, scan_csv_dir, scan_csv_tolerant
from climasift.sources.journal import Journal
from climasift.sources.lines import LINE_ORDER
from climasift.sources.points import scan_points
from climasift.sources.snapshots import SnapshotTable
from climasift.sources.tables import scan_csv, scan_parquet
from tests.helpers import read_csv_folder, rows, write_files
from tests.made_up_tables import BOM

XY = ["x", "y"]


def test_columns_resolve_by_name_in_every_dialect(spark, tmp_path):
    files = {
        "bom.csv": BOM + "X,Y\r\n1,2\r\n",
        "swapped.csv": '\n \t\n Y ;Note;X\n4;"a;b";3',
        "narrow.csv": "x\tz\r5\t9\r",
        "twice.csv": "x|x|y\n6|0|7\n8\n1|2|3|4\n",
    }
    assert rows(scan_csv_dir(spark, write_files(tmp_path, files), XY)) == [
        ("bom.csv", 1, 2),
        ("narrow.csv", 5, None),
        ("swapped.csv", 3, 4),
        ("twice.csv", 6, 7),
        ("twice.csv", 8, None),
    ]


def test_scan_filters_by_extension_and_depth_and_preserves_relative_paths(
    spark, tmp_path
):
    names = [
        "a.csv",
        "50% + é#.csv",
        "sub/a.csv",
        "year=1/a.csv",
        "notes.txt",
        "b.CSV",
        "_stats/mean.csv",
    ]
    folder = write_files(tmp_path / "in put", dict.fromkeys(names, "x,y\n1,2\n"))
    assert rows(scan_csv_dir(spark, folder, XY), "file_path") == [
        (name,) for name in sorted(names[:4])
    ]
    top_level_df = scan_csv_dir(spark, f"file://{folder}/", XY, recursive=False)
    assert rows(top_level_df, "file_path") == [("50% + é#.csv",), ("a.csv",)]


def test_scan_reads_hidden_files_but_skips_metadata_files(spark, tmp_path):
    names = [
        "A.csv",
        "_b.csv",
        ".c.csv",
        "_old/d.csv",
        "_year=1/e.csv",
        "12:30.csv",
        "_stats/f.csv",
        "_metadata.csv",
    ]
    metadata_files = [
        "_stats/mean.csv",
        "sub/_stats/std.csv",
        "_SUCCESS",
        "sub/.x.crc",
        "_temporary/0/part-0.csv",
    ]
    folder = write_files(
        tmp_path / "_é [1]", dict.fromkeys(names + metadata_files, BOM + "x,y\r\n1,2")
    )
    assert rows(scan_csv_dir(spark, folder, XY)) == [
        (name, 1, 2) for name in sorted(names)
    ]
    points_df = scan_points(spark, folder, XY).orderBy(*LINE_ORDER)
    assert [row.file_path for row in points_df.collect()] == sorted(names)


@pytest.mark.parametrize("name", ["there", "absent"])
def test_scan_raises_when_no_csv_files_are_found(spark, tmp_path, name):
    write_files(tmp_path / "there", {"notes.txt": "x\n1\n"})
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        scan_csv_dir(spark, str(tmp_path / name), XY)


@pytest.mark.parametrize("name", ["big.csv", "_big.csv"])
def test_scan_splits_large_file_and_skips_only_first_header(
    spark, tmp_path, configure, name
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    folder = write_files(
        tmp_path,
        {name: " \n" * 3000 + "".join(f"y;x\n{-i};{i}\n" for i in range(1500))},
    )
    files = CsvFiles.from_folder(spark, folder)
    assert files.lines.selectExpr("spark_partition_id()").distinct().count() > 1
    assert files.lines.select("split_start").distinct().count() > 8
    assert rows(files.rows(XY), *XY) == [(None, None)] * 1499 + [
        (i, -i) for i in range(1500)
    ]


def test_headers_are_detected_when_scan_partitioning_changes(
    spark, tmp_path, configure
):
    folder = write_files(
        tmp_path, {f"{i}.csv": "\n" * i + "x,y\n" + f"{i},1\n" * 50 for i in range(9)}
    )
    result_df = scan_csv_dir(spark, folder, XY)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    for setting, value in (("minPartitionNum", 1), ("maxPartitionBytes", 100)):
        configure(f"spark.sql.files.{setting}", value)
        assert rows(result_df.groupBy(*XY).count()) == [(i, 1, 50) for i in range(9)]


def test_invalid_utf8_does_not_affect_other_fields(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(b"x,y,H\xf6he\n1,2,\xe9t\xe9\n3,\xb04,\n\x1a")
    assert rows(scan_csv_dir(spark, str(tmp_path), XY), *XY) == [
        (None, None),
        (1, 2),
        (3, None),
    ]


def test_tolerant_reader_validates_each_file_independently(spark, tmp_path):
    files = {
        "good.csv": "X,Y,Note\n1,2,abc\n3,NA,\n",
        "zero.csv": "",
        "header.csv": "x,y\n",
        "long.csv": "x,y\n1,2\nabc,2,3\n",
        "junk.csv": "x\n1\nabc\n",
        "narrow.csv": "x\n1\n",
        "codes.csv": "x,y\n1,-9999\n",
    }
    result = scan_csv_tolerant(
        CsvFiles.from_folder(spark, write_files(tmp_path, files)), XY, [-9999]
    )
    assert rows(result.rows()) == [("good.csv", 1, 2), ("good.csv", 3, None)]
    assert rows(result.report) == [
        ("codes.csv", "no_rows", 1, 0),
        ("good.csv", "loaded", 2, 1),
        ("header.csv", "empty", 0, 0),
        ("junk.csv", "junk", 2, 0),
        ("long.csv", "long_line", 2, 0),
        ("narrow.csv", "lacks_feature", 1, 0),
        ("zero.csv", "empty", 0, 0),
    ]


def test_partially_corrupt_file_is_skipped_by_tolerant_reader_and_fails_strict_reader(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    folder = write_files(tmp_path, {"good.csv": "x,y\n1,2\n"})
    (tmp_path / "_latin.csv").write_bytes(b"x,y\n1,2\n\xff")
    # Hadoop writes a checksum sidecar file, so it detects the modified byte on read.
    storage.write_text_atomic(
        spark, f"{folder}/rotten.csv", "x,y\n" + "1,2\n" * 100_000
    )
    with (tmp_path / "rotten.csv").open("r+b") as file:
        file.seek(250_000)
        file.write(b"7")
    result = scan_csv_tolerant(CsvFiles.from_folder(spark, folder), XY, [])
    assert rows(result.rows()) == [("good.csv", 1, 2)]
    assert rows(result.report, "status", "kept_lines") == [
        ("loaded", 1),
        ("unreadable", 0),
        ("unreadable", 0),
    ]
    with pytest.raises(OSError, match="rotten.csv"):
        scan_csv_dir(spark, folder, XY)


def test_folder_inspection_reports_dialects_bad_lines_and_types(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    contents = {
        "a.csv": BOM + "x;y\r\n" + "1;2.5\r\n\r\n" * 200 + "1;abc\r\n3\r\n",
        "zero.csv": "",
    }
    files = CsvFiles.from_folder(spark, write_files(tmp_path, contents))
    dialects = rows(inspection.detect_file_dialects(files))
    assert dialects == [
        ("a.csv", True, "semicolon", 2, 202),
        ("zero.csv", False, None, 0, 0),
    ]
    assert rows(inspection.bad_lines(files, XY)) == [
        ("a.csv", 402, "junk", "y", "1;abc"),
        ("a.csv", 403, "short", None, "3"),
    ]
    assert rows(inspection.inferred_types(files), "raw_name", "inferred_type") == [
        ("x", "bigint"),
        ("y", "string"),
    ]


def test_scan_points_skips_malformed_and_non_finite_lines(spark, tmp_path):
    write_files(
        tmp_path, {"p.txt": "x,y\n\n1,2\n -1e1 , .5\n1,\n1,abc\n1,2,3\n1\n1,NaN\n1;2\n"}
    )
    single_file_df = scan_points(spark, str(tmp_path / "p.txt"), XY)
    assert rows(single_file_df, "file_path", *XY) == [
        ("p.txt", -10, 0.5),
        ("p.txt", 1, 2),
    ]
    assert scan_points(spark, str(tmp_path), XY, separator="[,;]").count() == 3


def test_scan_points_preserves_file_and_line_order_across_splits_and_compression(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    for name, numbers in {"_b.csv": range(2, 400), "b.csv": range(402, 900)}.items():
        write_files(tmp_path, {name: "".join(f"{i},0\n" for i in numbers)})
    (tmp_path / ".a.csv.gz").write_bytes(gzip.compress(b"0,0\n1,0\n"))
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"400,0\n401,0\n"))
    assert [
        row.x
        for row in scan_points(spark, str(tmp_path), XY).orderBy(*LINE_ORDER).collect()
    ] == list(range(900))


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "NA",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#x",
    ]
    df = create_local_dataframe(
        spark, [(text, i) for i, text in enumerate(texts)], "text string, i int"
    )
    sinks.write_csv(df, str(tmp_path / "out"))
    assert rows(
        scan_csv(spark, str(tmp_path / "out"), "text string, i int", multiline=True)
    ) == rows(df)


@pytest.mark.parametrize(
    "headers", [("i,x,y", "i,y,x"), (",x,y", ",y,x"), ("x,x,y", "x,y,x")]
)
def test_scan_csv_rejects_reordered_columns(spark, tmp_path, headers):
    folder = write_files(
        tmp_path, {f"{i}.csv": f"{header}\n0,1,2\n" for i, header in enumerate(headers)}
    )
    with pytest.raises(ValueError, match="headers differ"):
        scan_csv(spark, folder)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, folder, "i int, x int, y int").collect()


@pytest.mark.parametrize("record", ["32,5,20,1,3", '1,2,"two\nlines"'])
def test_scan_csv_rejects_malformed_records_regardless_of_selected_columns(
    spark, tmp_path, record
):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(
            spark, write_files(tmp_path, {"a.csv": f"x,y,note\n{record}\n"})
        ).select("x").collect()


@pytest.mark.parametrize("header", [",x,y", "x,X,y", BOM + "a, b ,c", 'a,"b,c",'])
def test_scan_csv_accepts_irregular_header_fields(spark, tmp_path, header):
    folder = write_files(
        tmp_path, dict.fromkeys(["a.csv", "b.csv"], f"{header}\n1,2.5,\n")
    )
    assert rows(scan_csv(spark, folder)) == [(1, 2.5, None)] * 2


def test_write_parquet_overwrites_with_row_limited_snappy_files(spark, tmp_path):
    sinks.write_parquet(spark.range(100), str(tmp_path / "out"))
    written_df = sinks.write_parquet(
        spark.range(0, 5, 1, 1), str(tmp_path / "out"), max_rows=2
    )
    footers = [pq.read_metadata(path) for path in (tmp_path / "out").glob("*.parquet")]
    assert sorted(footer.num_rows for footer in footers) == [1, 2, 2]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }
    keyed_df = scan_parquet(spark, f"{tmp_path}/out/*.parquet", "key")
    assert written_df.count() == keyed_df.select("key").distinct().count() == 5


def test_write_csv_by_source_partitions_output_and_splits_skewed_source(
    spark, tmp_path
):
    nested_path = "é folder/" * 33 + "a.csv"
    sources = ["big.csv"] * 400 + [
        "a.csv",
        "sub/a.csv",
        "007",
        "",
        None,
        f"1/{nested_path}",
        f"2/{nested_path}",
    ]
    df = create_local_dataframe(spark, enumerate(sources), "id bigint, source string")
    sinks.write_csv_by_source(
        df.repartition(3), str(tmp_path / "out"), "source", ["id"]
    )
    written_df = sinks.scan_csv_by_source(
        spark, str(tmp_path / "out"), "source", "id bigint", ordered=True
    )
    assert (
        written_df.orderBy("source", *sinks.PART_ORDER)["id", "source"].collect()
        == df.orderBy("source", "id").collect()
    )
    assert len(list((tmp_path / "out").glob("output=big.csv-*/*.csv"))) > 3
    assert read_csv_folder(next((tmp_path / "out").glob("output=sub_a.csv-*"))) == [
        {"id": "401"}
    ]


def test_statistics_files_round_trip(spark, tmp_path):
    stats = {
        "wind": FeatureStats(3, 0.1 + 0.2, 1e-8, -1.0, 2.0),
        "elevation": FeatureStats(3, 5.0, 1.0, 5.0, 5.0),
    }
    model_files.write_stats_json(spark, stats, f"{tmp_path}/stats.json")
    model_files.write_stats_csv(spark, stats, str(tmp_path))
    assert model_files.read_stats_json(spark, f"{tmp_path}/stats.json") == stats
    assert list(json.loads((tmp_path / "stats.json").read_text())["wind"]) == [
        "mean",
        "std",
        "min",
        "max",
        "count",
    ]
    assert (
        tmp_path / "_stats" / "std.csv"
    ).read_text() == ",std\nwind,1e-08\nelevation,1.0\n"
    assert model_files.read_stats_csv(spark, str(tmp_path)) == {
        "wind": Scale(0.1 + 0.2, 1e-8),
        "elevation": Scale(5, 1),
    }


def test_center_files_round_trip_losslessly(spark, tmp_path):
    centers = Centers.from_rows(XY, [(10, 1 / 3, -1e-300), (2, 1e22, 0.1 + 0.2)])
    model_files.write_centers_json(spark, centers, f"{tmp_path}/json")
    model_files.write_centers_jsonl(
        spark, ClusterSummary(centers, np.array([5, 2**40])), f"{tmp_path}/jsonl"
    )
    model_files.write_centers_text(spark, centers, f"{tmp_path}/text")
    expected = [tuple(row) for row in centers.rows()]
    assert (
        rows(model_files.read_centers_json(spark, f"{tmp_path}/json", XY)) == expected
    )
    assert (
        rows(model_files.read_centers_text(spark, f"{tmp_path}/text", XY)) == expected
    )
    expected_with_counts = [(*expected[0], 5), (*expected[1], 2**40)]
    assert (
        rows(model_files.read_centers_jsonl(spark, f"{tmp_path}/jsonl", XY))
        == expected_with_counts
    )
    model_df = model_files.model_to_table(spark, "m", centers)
    assert model_files.models_from_table(model_df, XY)["m"].rows() == centers.rows()


def test_centers_load_in_cluster_id_order_from_multiple_part_files(spark, tmp_path):
    folder = write_files(tmp_path, {"part-0": "2\t5,6\n0\t1,2\n", "part-1": "1\t3,4\n"})
    loaded = Centers.from_frame(model_files.read_centers_text(spark, folder, XY), XY)
    assert loaded.rows() == [[0, 1, 2], [1, 3, 4], [2, 5, 6]]


def test_scratch_folders_are_unique_empty_and_inside_shared_folder(spark):
    first = storage.create_scratch_folder(spark, "test")
    second = storage.create_scratch_folder(spark, "test")
    assert first != second
    assert Path(first).parent == Path(storage.get_shared_folder(spark))
    assert storage.list_names(spark, first) == []


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]", "local[4]"]
)
def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(
    master, tmp_path, monkeypatch
):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    if master == "local[4]":
        assert Path(storage.get_shared_folder(session)).parent == tmp_path
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.get_shared_folder(session)


def test_journal_skips_partially_written_records(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for record_id, value in ((0, "first"), (1, "draft"), (1, "second"), (2, "third")):
        journal.write(record_id, {"value": value})
    (tmp_path / "journal" / "0000000002.json").write_text('{"val')
    (tmp_path / "journal" / "0000000003.json").write_text("")
    assert journal.latest() == journal.latest(before=3) == (1, {"value": "second"})
    assert journal.latest(before=1) == (0, {"value": "first"})
    assert journal.latest(before=0) is None


@pytest.mark.parametrize("first", [0, 1])
def test_journal_returns_latest_record_after_each_write(spark, tmp_path, first):
    journal = Journal(spark, str(tmp_path))
    for record_id in range(first, 19):
        journal.write(record_id, {})
        assert journal.latest() == (record_id, {})


def test_snapshot_table_replaces_only_affected_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    partition_expr = "string(id DIV 10)"
    SnapshotTable(spark, path).replace(spark.range(0, 30, 5), partition_expr)
    previous_snapshot_df = SnapshotTable(spark, path).read()
    SnapshotTable(spark, path).replace(
        spark.range(11, 12), partition_expr, emptied={"2"}
    )
    (tmp_path / "table" / "data-000002-underway" / "part=0").mkdir(parents=True)
    table = SnapshotTable(spark, path)
    assert rows(table.read()) == [(0,), (5,), (11,)]
    assert rows(table.read({"1", "2"})) == [(11,)]
    assert previous_snapshot_df.count() == 6
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=1",
        "part=2",
    ]


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, path).read()
    SnapshotTable(spark, path).replace(spark.range(2))
    with pytest.raises(Exception, match="stop here"):
        SnapshotTable(spark, path).replace(
            spark.range(99).where("IF(id < 98, true, raise_error('stop here'))")
        )
    assert rows(SnapshotTable(spark, path).read()) == [(0,), (1,)]
