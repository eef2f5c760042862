"""Check SimHash fingerprints, the Gray-code index and connected components against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from climasift.frames import create_local_dataframe
from climasift.llm import gray_index, queries
from climasift.llm.components import connected_components
from climasift.llm.simhash import drop_near_duplicates, near_duplicate_groups
from climasift.llm.tables import read_table
from climasift.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def least_reachable(edges):
    components = {}
    for src, dst in edges:
        if src != dst and dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_pairs(codes, max_distance):
    codes = np.array(codes, np.uint64)
    return np.argwhere(
        np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    ).tolist()


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [simhash(text) for _, text in rows]
    component_roots = least_reachable(near_pairs(fingerprints, 3))
    ids = [2**63 - 1 if doc_id is None else doc_id for doc_id, _ in rows]
    return [
        (row[0], fingerprints[i], ids[component_roots.get(i, i)])
        for i, row in enumerate(rows)
    ]


def make_clustered_fingerprints():
    """Generate fingerprints from random walks that flip a few bits per step, plus one dense cluster."""
    rng = random.Random(0)
    codes = {0, 2**63, 2**64 - 1}
    for _ in range(150):
        code = rng.getrandbits(64)
        for _ in range(6):
            codes.add(
                code := code
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    return np.array(
        sorted(codes | {code ^ rng.getrandbits(10) << 27 for _ in range(400)}),
        np.uint64,
    )


@pytest.mark.parametrize(("distance", "segment_size"), [(3, 2**14), (3, 40), (4, 300)])
def test_index_components_match_all_pairs_search(spark, distance, segment_size):
    codes = make_clustered_fingerprints()
    signed = codes.view(np.int64).tolist()
    edges = gray_index.find_hamming_edges(
        create_local_dataframe(spark, zip(signed), "code long"), distance, segment_size
    ).collect()
    assert least_reachable(edges) == least_reachable(
        (signed[i], signed[j]) for i, j in near_pairs(codes, distance)
    )


def test_each_bit_is_stored_once_per_root_to_leaf_path():
    codes = make_clustered_fingerprints()
    reconstructed = np.zeros_like(codes)
    bit_counts = np.zeros(len(codes), int)
    for height, (patterns, masks) in enumerate(
        reversed(gray_index.build_levels(codes))
    ):
        nodes = np.arange(len(codes)) // 4**height
        reconstructed |= patterns[nodes] & masks[nodes]
        bit_counts += np.bitwise_count(masks[nodes])
    assert (reconstructed == codes).all()
    assert (bit_counts == 64).all()


def test_connected_components_of_chain_and_star_graphs_without_broadcast(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    chain = random.Random(0).sample(range(1000, 1040), 40)
    edges = [*zip(chain, chain[1:], strict=False), *((999, i) for i in range(300))]
    edges += [(400, 401), (401, 400), (5000, 5000)]
    actual = connected_components(
        create_local_dataframe(spark, [*edges, (400, None)], "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(least_reachable(edges).items())


def test_groups_and_drops_near_duplicates_with_edge_cases(spark):
    words = generate_text(1, 600).split()
    near_duplicates = [
        (i, " ".join(words[:i] + ["changed"] + words[i + 1 :]).upper())
        for i in range(30)
    ]
    rows = (
        make_edge_case_documents()
        + near_duplicates
        + [(i, generate_text(2, 50)) for i in range(30, 60)]
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = expected_groups(rows)
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in near_duplicate_groups(docs_df).collect()
    ]
    assert Counter(actual) == Counter(expected)

    deduped_df = drop_near_duplicates(docs_df.where("doc_id != 902"))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {i for i, _, g in expected if i == g != 902}
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicate_groups_on_realistic_documents(spark, data_dir):
    groups = expected_groups(
        read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert (
        sorted(queries.near_duplicate_components(spark, data_dir).collect()) == expected
    )
