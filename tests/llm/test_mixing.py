"""Test source mixing against targets computed with exact rational arithmetic."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from climasift.frames import create_local_dataframe
from climasift.llm import mixing, queries
from climasift.llm.tables import read_table
from climasift.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SOURCES = ["hot", "b", "hot", "Z", "é", "hot", "", "\U0001f600", "\uffee", None]
ROWS = [
    *((i, generate_text(i, i % 50), SOURCES[i % len(SOURCES)]) for i in range(400)),
    *((doc_id, text, "odd") for doc_id, text in make_edge_case_documents()),
    (1000, "three words only", "tiny"),
    (1001, None, "void"),
]


def table(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string, source string")
    )


def size(text):
    return len((text or "").encode().split())


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return sizes, targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(plan, rows):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (i, size(text)) for i, text, _ in rows
    )
    sizes, targets = expected_targets(rows)
    by_source = defaultdict(list)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_plan_meets_targets_regardless_of_partitioning(spark, configure):
    docs = table(spark, ROWS)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, 3))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
    baseline = plan.collect()
    assert_meets_targets(baseline, ROWS)

    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert Counter(
        mixing.plan_mix(docs.repartition(5), mixing.cyclic_weights(docs, 3)).collect()
    ) == Counter(baseline)


def test_mix_word_counts_match_plan(spark):
    weights = create_local_dataframe(
        spark,
        [("hot", 1.0), (None, 4.0), ("odd", 2.5), ("b", None)],
        "source string, weight double",
    )
    plan = mixing.plan_mix(table(spark, ROWS), weights, share=0.1)
    planned_counts = Counter()
    actual_counts = Counter()
    texts = [text or "" for _, text, _ in ROWS]
    for row in plan.collect():
        planned_counts[row.source] += row.taken
    for row in mixing.mix_documents(table(spark, ROWS), plan).collect():
        assert size(row.text) == row.n_words
        assert any(text.startswith(row.text) for text in texts)
        actual_counts[row.source] += row.n_words
    assert actual_counts == planned_counts
    assert set(actual_counts) == {"hot", None, "odd"}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_samples_nothing_from_empty_or_blank_input(spark, rows):
    plan = mixing.plan_mix(
        table(spark, rows), mixing.cyclic_weights(table(spark, rows), 3)
    )
    assert sorted(row[:5] for row in plan.collect()) == [
        (row[0], 0, 0, 0, 0) for row in rows
    ]


def test_plan_meets_targets_on_realistic_documents(spark, data_dir):
    rows = read_table(spark, data_dir, "documents")[
        "doc_id", "text", "source"
    ].collect()
    assert_meets_targets(queries.source_mix(spark, data_dir).collect(), rows)
