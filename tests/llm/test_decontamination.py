"""Test the q-gram filter against brute-force alignment, using synthetic benchmark items and perturbed copies."""

import random

import numpy as np
import pytest

from climasift.frames import create_local_dataframe
from climasift.llm import qgram_filter, queries
from climasift.llm.decontamination import (
    ContaminationSearch,
    drop_contaminated,
    flag_contaminated,
)
from climasift.llm.qgram_filter import ProbeIndex
from climasift.llm.tables import read_table
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 60)),
    (2, generate_text(2, 8)),
    (None, generate_text(3, 30)),
    (4, None),
    (5, "one"),
    (1, generate_text(1, 60)),
]


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "x" + text[position]])
            + text[position + 1 :]
        )
    return text


def substring_edit_distance(probe, text):
    """Return the minimum edit distance between the probe and any substring of the text."""
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in probe:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[:-1] + (text != ord(character)), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


@pytest.mark.parametrize(
    ("gram", "error_rate", "alphabet"),
    [(9, 0.08, "abcdefgh"), (4, 0.2, "abc"), (3, 0.1, "ab")],
)
@pytest.mark.parametrize("hits_at_once", [500, 2**20])
def test_filter_has_no_false_negatives_or_false_positives(
    monkeypatch, gram, error_rate, alphabet, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(gram)
    probes = [
        "".join(rng.choices(alphabet, k=rng.randint(12, 100))) for _ in range(8)
    ] + ["a" * 40]
    texts = ["", "a" * 300, probes[0][:20], probes[0][20:]]
    for probe in probes * 8:
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 3, 40]))) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(
                rng, probe, rng.randint(0, int(len(probe) * error_rate) + 2)
            )
            + suffix
        )
    texts = [np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts]

    index = ProbeIndex.build(probes, gram, error_rate)
    actual = {}
    for matches in index.matches(texts):
        for text, probe, distance in zip(*matches, strict=True):
            actual[text, probe] = min(distance, actual.get((text, probe), distance))
    distances = {
        (t, p): substring_edit_distance(probe, text)
        for t, text in enumerate(texts)
        for p, probe in enumerate(probes)
    }
    assert actual == {
        pair: distance
        for pair, distance in distances.items()
        if distance <= index.budgets[pair[1]]
    }


@pytest.mark.parametrize(
    "search", [ContaminationSearch(), ContaminationSearch(probes_per_pass=4)]
)
def test_detects_exact_partial_and_fuzzy_contamination(spark, search):
    item = BENCHMARK_ITEMS[0][1]
    contaminated = {
        1: f"{generate_text(10, 20_000)} {item}",
        2: item.upper().replace(" ", " ** "),
        3: f"{generate_text(11, 30)} {apply_random_edits(random.Random(0), item, 12)}",
        4: f"{item[90:260]} {generate_text(12, 30)}",
        5: f"{BENCHMARK_ITEMS[1][1]}\n{item}",
        6: BENCHMARK_ITEMS[2][1],
    }
    clean = [
        (7, item[:60] + generate_text(13, 50) + item[-60:]),
        *make_edge_case_documents(),
    ]
    docs = with_conflicting_columns(documents(spark, [*contaminated.items(), *clean]))
    results = flag_contaminated(
        docs, benchmark(spark, BENCHMARK_ITEMS), search
    ).collect()
    assert len(results) == len(contaminated) + len(clean)
    flagged = {row.doc_id: row.item_ids for row in results if row.contaminated}
    assert flagged == {1: [1], 2: [1], 3: [1], 4: [1], 5: [1, 2], 6: []}

    decontaminated_df = drop_contaminated(
        docs, benchmark(spark, BENCHMARK_ITEMS), search
    )
    assert decontaminated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted((row[:2] for row in decontaminated_df.collect()), key=repr) == sorted(
        clean, key=repr
    )


def test_detects_excerpts_at_any_offset(spark):
    words = generate_text(20, 400).replace(",", "").replace(".", "").split() + [
        f"w{i}" for i in range(30)
    ]
    item = " ".join(words)
    excerpts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    excerpts += [
        item[start : start + size]
        for size in (70, 120)
        for start in range(len(item) - size + 1)
    ]
    docs = documents(
        spark,
        enumerate(
            f"{generate_text(i, 1 + i % 4)} {excerpt} 000"
            for i, excerpt in enumerate(excerpts, 100)
        ),
    )
    results = flag_contaminated(docs, benchmark(spark, [(1, item)])).collect()
    assert len(results) == len(excerpts)
    assert sum(row[1:] != (True, [1], 0) for row in results) == 0


def test_tolerates_consecutive_edits_at_any_offset(spark):
    item = "".join(random.Random(0).choices("abcdefgh", k=260))
    excerpts = [
        item[start : start + 46] + "x" * 8 + item[start + 54 : start + 100]
        for start in range(161)
    ]
    results = flag_contaminated(
        documents(spark, enumerate(excerpts)), benchmark(spark, [(1, item)])
    ).collect()
    assert [row.edit_distance for row in results] == [8] * len(excerpts)


@pytest.mark.parametrize("hits_at_once", [50, 2**20])
def test_overlapping_probes_match_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    sources = ["".join(rng.choices("abc", k=90)), "ab" * 20]
    probes = [
        (n, start, size)
        for n, s in enumerate(sources)
        for start in range(len(s) - 29)
        for size in (20, 30)
    ]
    texts = [
        apply_random_edits(rng, s[rng.randrange(len(s) - 25) :][:45], rng.randint(0, 5))
        for s in sources * 8
    ]
    texts = [
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
        for text in [sources[0][58:], *texts]
    ]

    index = ProbeIndex.build(sources, 4, 0.1, list(np.array(probes).T))
    actual = {}
    for matches in index.matches(texts):
        for text, probe, distance in zip(*matches, strict=True):
            actual[text, probe] = min(distance, actual.get((text, probe), distance))
    probe_texts = [sources[n][start : start + size] for n, start, size in probes]
    distances = {
        (t, p): substring_edit_distance(probe, text)
        for t, text in enumerate(texts)
        for p, probe in enumerate(probe_texts)
    }
    assert actual == {
        pair: distance
        for pair, distance in distances.items()
        if distance <= index.budgets[pair[1]]
    }


def test_empty_inputs_report_no_contamination(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert flag_contaminated(
        documents(spark, [(1, "text")]), benchmark(spark, [])
    ).collect() == [(1, False, [], None)]


def test_flags_realistic_documents_containing_benchmark_items(spark, data_dir):
    items = [
        row.text.casefold()
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = read_table(spark, data_dir, "documents").collect()
    expected_ids = {
        row.doc_id for row in docs if any(item in row.text.casefold() for item in items)
    }
    assert {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir)
        .where("contaminated")
        .collect()
    } == expected_ids
    assert expected_ids
