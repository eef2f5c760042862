"""Round-trip tests for WARC archives. The pages and archive corruption are synthetic."""

import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from climasift.frames import create_local_dataframe
from climasift.llm import queries, queries_sql, warc
from climasift.llm.warc_format import encode_record, read_records
from tests.compare import assert_matches_sql
from tests.llm.made_up import generate_text, with_conflicting_columns

BLOCKS = [
    b"",
    b"a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    random.Random(0).randbytes(70_000),
    b"last",
]
MEMBERS = [encode_record({"WARC-Type": "resource"}, block, 6) for block in BLOCKS]


def read(content):
    return list(read_records(io.BytesIO(content)))


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


def test_records_are_framed_by_content_length_with_exact_offsets():
    archive = b"".join(MEMBERS)
    records = read(archive)
    assert [(record.payload, record.error) for record in records] == [
        (block, None) for block in BLOCKS
    ]
    assert [
        archive[record.offset : record.offset + record.length] for record in records
    ] == MEMBERS


@pytest.mark.parametrize(
    "damaged",
    [MEMBERS[2][:500], MEMBERS[2][:-5] + b"\0" * 5, b"not gzip", MEMBERS[1][:-9]],
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged):
    records = read(MEMBERS[1] + damaged + MEMBERS[3])
    assert [record.payload for record in records if not record.error] == [
        BLOCKS[1],
        BLOCKS[3],
    ]
    assert [(record.offset, record.length) for record in records if record.error] == [
        (len(MEMBERS[1]), len(damaged))
    ]
    assert read(damaged)[0].error


@pytest.mark.parametrize(
    ("headers", "error"),
    [
        (
            f"content-length:\r\n 2\r\nWARC-Block-Digest: sha256:{hashlib.sha256(b'hi').hexdigest()}",
            None,
        ),
        ("Content-Length: 3", "content length does not frame the record"),
        ("Content-Length: two", "content length does not frame the record"),
        ("Content-Length: 2\r\nWARC-Block-Digest: sha1:AAAA", "block digest differs"),
        (
            "Content-Length: 2\r\nWARC-Payload-Digest: sha1:AAAA",
            "payload digest differs",
        ),
    ],
)
def test_validates_length_and_digests_of_third_party_records(headers, error):
    member = gzip.compress(f"WARC/1.0\r\n{headers}\r\n\r\nhi\r\n\r\n".encode())
    assert [record.error for record in read(member)] == [error]


def test_round_trip_of_edge_case_pages_with_duplicate_payloads(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    rows = [(i, f"http://a.example/{i}", large_html) for i in range(40)] + [
        (39, "http://a.example/39", large_html)
    ] * 2
    rows += [
        (40, None, small_html),
        (41, "", small_html),
        (42, "http://b/ é\r\nWARC-Type: x", None),
        (43, "x", ""),
    ]
    rows += [
        (None, None, large_html),
        (-1, "long", generate_text(0, 200_000)),
        (0, "http://a.example/0", large_html),
    ]
    output_dir = tmp_path / "new archives"
    manifest_df = warc.write_warc(
        pages(spark, rows).coalesce(2), str(output_dir), file_bytes=4000
    )
    assert manifest_df.count() == len(list(output_dir.glob("*.warc.gz"))) > 2

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id not in (39, None)
        type_and_reference = ("revisit", 39) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    records_df = warc.read_warc(manifest_df)
    assert Counter(
        row[:5] for row in warc.index_archived_pages(records_df).collect()
    ) == Counter(expected)
    assert {bytes(row.payload).decode() for row in records_df.collect()} == {
        html or "" for _, _, html in rows
    }
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
        for path in output_dir.glob("*.gz")
    ) == len(rows)

    with pytest.raises(Exception, match="No response"):
        warc.index_archived_pages(
            records_df.where("headers['warc-type'] = 'revisit'")
        ).collect()
    truncated_path = next(output_dir.glob("*.gz"))
    truncated_path.write_bytes(truncated_path.read_bytes()[:-3])
    with pytest.raises(Exception, match="truncated"):
        warc.index_archived_pages(records_df)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages(spark, rows), str(output_dir))


def test_empty_input_writes_no_archive(spark, tmp_path):
    assert (
        warc.index_archived_pages(
            warc.read_warc(warc.write_warc(pages(spark, []), str(tmp_path)))
        ).collect()
        == []
    )


def test_round_trip_of_realistic_pages(spark, data_dir):
    assert_matches_sql(
        queries.archive_round_trip(spark, data_dir),
        queries_sql.ARCHIVE_ROUND_TRIP,
        data_dir,
    )
