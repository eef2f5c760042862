"""Check substring deduplication, the count-min sketch and suffix sorting against brute-force references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from climasift.llm import queries, queries_sql
from climasift.llm.arrays import lengths_to_offsets, find_true_runs
from climasift.llm.count_min import CountMinSketch
from climasift.llm.substring_dedup import (
    RepeatedWindowSearch,
    remove_repeated_windows,
    strip_repeated_windows,
)
from climasift.llm.suffix_dedup import RepeatedStringSearch, remove_repeated_strings
from climasift.llm.suffix_sort import group_equal_windows, suffix_array
from climasift.llm.tables import read_table
from climasift.llm.units import split_bytes, split_words
from tests.compare import assert_matches_sql
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

small_alphabet_docs = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes), max_size=6
)


def make_overlapping_documents():
    """Build documents with overlapping passages. About a third are exact duplicates of one text."""
    rng = random.Random(0)
    shared_words = [generate_text(seed, 120).split(" ") for seed in range(3)]

    def make_passages(seed):
        start = rng.randrange(60)
        return [
            generate_text(seed, rng.randrange(30)),
            " ".join(rng.choice(shared_words)[start : start + rng.randrange(10, 60)]),
        ]

    texts = [
        (
            "\n".join(make_passages(10 + i) + make_passages(200 + i))
            if i % 3
            else generate_text(5, 80)
        )
        for i in range(90)
    ]
    # Long texts are processed in chunks. Offset the second copy so the chunk boundaries do not align.
    long_text = generate_text(6, 25_000)
    return list(
        enumerate([*texts, long_text, long_text[5000:].replace(" zu ", " za ")])
    )


def expected_deduplicated_words(rows, length):
    words = {(doc_id, text): (text or "").encode().split() for doc_id, text in rows}
    seen, deduped = set(), {}
    for key in sorted(words, key=lambda key: (key[0] is None, key[0])):
        windows = [
            tuple(words[key][i : i + length])
            for i in range(len(words[key]) - length + 1)
        ]
        removed_indices = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(length)
        }
        deduped[key] = [
            word for i, word in enumerate(words[key]) if i not in removed_indices
        ]
        seen.update(windows)
    return [
        (
            key[0],
            len(words[key]),
            len(words[key]) - len(deduped[key]),
            b" ".join(deduped[key]),
        )
        for key in rows
    ]


def kept_bytes(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes_by_doc, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            removed_mask[start : start + length] = True
        spans = tuple(
            zip(
                *(bounds.tolist() for bounds in find_true_runs(removed_mask)),
                strict=True,
            )
        )
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


@settings(deadline=None)
@given(small_alphabet_docs, st.integers(1, 12))
def test_suffix_array_and_window_ranks_match_brute_force(texts, length):
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    row_offsets = lengths_to_offsets([len(text) for text in texts])
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    assert suffix_array(symbols, row_offsets).tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    windows = {
        start: suffix[:length]
        for start, suffix in enumerate(suffixes)
        if len(suffix) >= length
    }
    distinct = sorted(set(windows.values()))
    starts, ranks = group_equal_windows(symbols, row_offsets, length)
    assert dict(zip(starts, ranks, strict=True)) == {
        start: distinct.index(w) for start, w in windows.items()
    }


@settings(deadline=None)
@given(
    st.lists(st.text("ab \t\n\x0b\x1c\u00a0", max_size=12).map(str.encode), min_size=1)
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    units = split_words(pa.array([b"sliced away", *texts])[1:])
    words = [word + b" " for text in texts for word in text.split()]
    assert (
        units.contents(np.arange(len(units)), np.arange(len(units)) + 1).to_pylist()
        == words
    )
    assert np.diff(units.rows).tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, units.gram_hashes(1), strict=True))) == len(set(words))


@settings(deadline=None)
@given(small_alphabet_docs)
def test_repeated_substring_anchor_is_counted_at_least_twice(texts):
    search = RepeatedStringSearch(9, 3)
    units = split_bytes(pa.array(texts, pa.binary()))
    starts = np.flatnonzero(units.window_starts(9))
    substrings = units.contents(starts, starts + 9).to_pylist()
    counts = Counter(search.counted_keys(units))
    for substring, key in zip(
        substrings, search.window_keys(units)[starts], strict=True
    ):
        assert counts[key] >= min(substrings.count(substring), 2)


def test_sketch_never_underestimates_and_rarely_overestimates():
    codes = np.random.default_rng(0).integers(-(2**31), 2**31, 2**18, np.int32)
    codes[:5000] = codes[5000:10_000]
    _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
    assert (CountMinSketch(1, width_bits=8).estimates(codes) >= counts[inverse]).all()
    overcounts = CountMinSketch.for_keys(len(codes)).estimates(codes) - counts[inverse]
    assert overcounts.min() == 0
    assert (overcounts > 0).mean() < 0.005


def test_hot_key_is_capped_at_two_entries_per_block():
    assert CountMinSketch(7).part(0, np.zeros(10_000, np.uint64))[
        "codes"
    ].combine_chunks().value_lengths().to_pylist() == [2]


@pytest.mark.parametrize(
    "search",
    [
        RepeatedWindowSearch(),
        RepeatedWindowSearch(block_bytes=20_000, bucket_passages=3),
    ],
)
def test_removes_windows_seen_in_earlier_documents(spark, search):
    rows = make_overlapping_documents() + make_edge_case_documents()
    result_rows = remove_repeated_windows(
        with_conflicting_columns(documents(spark, rows)), search
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join((row.text or "").encode().split()),
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(expected_deduplicated_words(rows, 13))
    assert {
        (row.doc_id, row.text) for row in result_rows if not row.removed_spans
    } <= set(rows)
    assert {row.bucket for row in result_rows} == {"extra"}


def test_window_removal_preserves_formatting_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b c"),
        (2, " x\t y a b c z\n"),
        (3, "x a\nb c z a b c"),
        (4, "a b  c"),
        (5, ""),
        (6, None),
    ]
    deduped_df = strip_repeated_windows(
        with_conflicting_columns(documents(spark, rows)), RepeatedWindowSearch(3, 2)
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: "x\t y z",
        3: "x",
        5: "",
        6: None,
    }


@pytest.mark.parametrize(
    "search",
    [
        RepeatedStringSearch(),
        RepeatedStringSearch(30, 8, block_bytes=20_000, bucket_passages=3),
    ],
)
def test_removes_all_occurrences_of_repeated_strings(spark, search):
    source_text = generate_text(7, 100)
    boundary_rows = [
        (100, source_text[:199]),
        (101, source_text[199:398]),
        (102, source_text),
        (103, "b" * 200),
        (104, "c" * 201),
    ]
    rows = make_overlapping_documents() + make_edge_case_documents() + boundary_rows
    result_rows = remove_repeated_strings(
        with_conflicting_columns(documents(spark, rows)), search
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(kept_bytes(rows, search.length))


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_strings])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_window_removal_on_realistic_documents(spark, data_dir):
    assert_matches_sql(
        queries.repeated_window_removal(spark, data_dir),
        queries_sql.REPEATED_WINDOW_REMOVAL,
        data_dir,
    )


def test_string_removal_on_realistic_documents(spark, data_dir):
    expected = []
    for doc_id, spans, deduped in kept_bytes(
        read_table(spark, data_dir, "documents")["doc_id", "text"].collect(), 200
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduped) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert sorted(queries.repeated_string_removal(spark, data_dir).collect()) == sorted(
        expected
    )
