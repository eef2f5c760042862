"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climasift.frames import aggregate, with_columns
from climasift.llm.components import connected_components
from climasift.llm.gray_index import find_hamming_edges
from climasift.llm.tables import (
    select_with_key,
    join_one_per_key,
    materialize,
    materialize_lookup,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
# Small enough that the per-bit counts for a batch of hashes fit in 16 bits.
_VOTE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are weighted by frequency.
    A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts without words hash to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows are all returned, and null ids sort last.
    Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    fingerprints = _fingerprint_documents(documents, shingle_words)
    duplicates = _group_fingerprints(fingerprints, max_distance).where(
        "copies > 1 OR leader != first"
    )
    lookup = materialize_lookup(
        duplicates.select("fingerprint", "copies", "leader.doc_key"),
        "fingerprint",
        "copies",
    )
    joined = lookup.join(fingerprints, {"component": "doc_key"}, "left")
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(component, doc_key) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """
    canonical = _group_fingerprints(
        _fingerprint_documents(documents, shingle_words), max_distance
    ).where("leader = first")
    return join_one_per_key(
        documents, materialize(canonical.select("leader.*"), "leaders")
    )


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    texts = select_with_key(documents, {"doc_id": "doc_id", "text": "text"})
    return materialize(
        texts.withColumn("fingerprint", fingerprint(F.col("text"), shingle_words)).drop(
            "text"
        ),
        "prints",
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to the canonical document of its connected component.

    ``copies`` is the fingerprint's row count, ``first`` is its smallest document key, and ``leader`` is the
    smallest document key in the component.
    """
    aggregations = {"first": "min(struct(doc_key, text_key))", "copies": "count(*)"}
    groups = materialize(
        aggregate(fingerprints, ["fingerprint"], aggregations), "classes"
    )
    components = connected_components(
        find_hamming_edges(groups.select("fingerprint"), max_distance)
    )
    joined = groups.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    connected = joined.where("component IS NOT NULL")
    canonical = aggregate(
        connected, ["component"], {"leader": "min(first)", "size": "count(*)"}
    )
    joined = with_columns(joined, {"component": "coalesce(component, fingerprint)"})
    with_canonical = materialize_lookup(canonical, "component", "size").join(
        joined, {"leader": "leader"}, "left"
    )
    return with_columns(with_canonical, {"leader": "coalesce(leader, first)"})
