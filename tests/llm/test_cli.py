"""End-to-end CLI tests using synthetic pages, rules and weights."""

from climasift.frames import create_local_dataframe
from climasift.llm.cli import main
from tests.helpers import rows, write_files


def test_warc_round_trip(spark, tmp_path):
    pages = create_local_dataframe(
        spark,
        [(1, "http://a.example/", "<p>text")],
        "page_id long, url string, html string",
    )
    pages.write.parquet(f"{tmp_path}/pages")
    main(["write-warc", f"{tmp_path}/pages", f"{tmp_path}/crawl é/100%"])
    main(["read-warc", f"{tmp_path}/crawl é", f"{tmp_path}/records"])
    assert rows(spark.read.parquet(f"{tmp_path}/records"), "payload", "error") == [
        (b"<p>text", None)
    ]


def test_mix_reads_weights_from_csv(spark, tmp_path):
    docs = create_local_dataframe(
        spark,
        [(1, "a b c", "big"), (2, "d", "small")],
        "doc_id long, text string, source string",
    )
    docs.write.parquet(f"{tmp_path}/docs")
    write_files(tmp_path, {"weights.csv": "source,weight\nbig,1\nsmall,1\n"})
    main(
        [
            "mix",
            f"{tmp_path}/docs",
            f"{tmp_path}/mix",
            "--weights",
            f"{tmp_path}/weights.csv",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/mix"), "text", "epoch") == [
        ("a b", 0),
        ("d", 0),
        ("d", 1),
    ]
