"""Detects benchmark contamination by finding documents with an exact or approximate match of a benchmark passage."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climasift.frames import (
    aggregate,
    aggregate_row,
    create_local_dataframe,
    with_columns,
)
from climasift.llm.arrays import chunk_batches, find_equal_runs, find_true_runs
from climasift.llm.qgram_filter import TextNormalizer, ProbeIndex
from climasift.llm.tables import (
    DOCUMENT_KEY,
    select_with_key,
    materialize,
    join_on_document_key,
)

_PIECES_SCHEMA = "item_id long, piece string, offsets array<int>, lengths array<int>"
_MATCHES_SCHEMA = "doc_key long, text_key long, item_id long, edit_distance long"
_CHUNK_BYTES = 2**19
_PIECE_OFFSETS = 1024


@dataclass(frozen=True)
class ContaminationSearch:
    """Configuration for contamination detection.

    Matching ignores case, punctuation and spacing. Two probes start at every character of a benchmark item,
    provided they fit. The short probe spans ``passage_chars`` characters or ``passage_words`` whole words,
    whichever ends first. The long probe spans ``probe_chars`` characters, so it tolerates clustered edits. An item
    shorter than ``probe_chars`` is itself a probe. A document is contaminated by an item if it contains one of
    its probes with at most ``error_rate`` edits per character. Anything shorter than ``min_chars`` is ignored
    because it would match by chance.

    ``gram`` is the q-gram length of the filter. Executors hold about ``probes_per_pass`` probes at a time, roughly
    200 MB by default; a larger benchmark requires multiple passes over the documents.
    """

    probe_chars: int = 100
    passage_chars: int = 70
    passage_words: int = 13
    error_rate: float = 0.08
    min_chars: int = 24
    gram: int = 9
    probes_per_pass: int = 8_000_000

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.gram
            <= self.min_chars
            <= min(self.passage_chars, self.probe_chars)
        ):
            raise ValueError(
                "gram, min_chars and the lengths of probes must be positive and in rising order"
            )

    def probes(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets, in ascending order, and lengths of a normalized item's probes."""
        offsets, (word_starts, word_ends) = np.arange(len(item)), find_true_runs(
            item != ord(" ")
        )
        last_word_indices = (
            np.searchsorted(word_starts, offsets) + self.passage_words - 1
        )
        ends = np.append(word_ends, len(item) + 1).take(last_word_indices, mode="clip")
        short_lengths = np.clip(ends - offsets, self.min_chars, self.passage_chars)
        long_lengths = np.full(
            len(item), np.clip(len(item), self.min_chars, self.probe_chars)
        )
        offsets = np.repeat(offsets, 2)
        lengths = np.column_stack([short_lengths, long_lengths]).ravel()
        in_bounds = offsets + lengths <= len(item)
        return offsets[in_bounds], lengths[in_bounds]

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Normalize items and split long ones into pieces that overlap, so each probe is fully contained in its piece."""
        normalizer = TextNormalizer()
        int_list_type = pa.list_(pa.int32())
        schema = pa.schema(
            {
                "item_id": pa.int64(),
                "piece": pa.string(),
                "offsets": int_list_type,
                "lengths": int_list_type,
            }
        )
        for batch in chunk_batches(batches, "text", _CHUNK_BYTES):
            rows = []
            for item in batch.to_pylist():
                code_points = normalizer.fold(item["text"])
                text = code_points.tobytes().decode("utf-32-le").rstrip()
                offsets, lengths = self.probes(code_points[: len(text)])
                for first, count in zip(
                    *find_equal_runs(offsets // _PIECE_OFFSETS), strict=True
                ):
                    starts = offsets[first : first + count]
                    sizes = lengths[first : first + count]
                    piece = text[starts[0] : (starts + sizes).max()]
                    rows.append(
                        (
                            item["item_id"],
                            piece,
                            (starts - starts[0]).tolist(),
                            sizes.tolist(),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def find_matches(
    config: ContaminationSearch, documents: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Return the minimum probe ``edit_distance`` for each document key and matched ``item_id``."""
    spark = documents.sparkSession
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "binary(text) AS text")
    pieces = materialize(items.mapInArrow(config.pieces, _PIECES_SCHEMA), "pieces")
    # Every character is indexed, so budget two probes per character even where no probe fits.
    stats = aggregate_row(
        pieces, {"pieces": "count(*)", "probes": "coalesce(2 * sum(length(piece)), 0)"}
    )
    num_passes = min(math.ceil(stats.probes / config.probes_per_pass), stats.pieces)
    texts = select_with_key(documents, {"text": "binary(text)"})
    bucket_expr = f"pmod(xxhash64(item_id, piece), {num_passes})"
    buckets = (
        pieces.where(f"{bucket_expr} = {bucket_id}").toArrow()
        for bucket_id in range(num_passes)
    )
    bucket_matches = [
        _scan_for_matches(config, texts, bucket) for bucket in buckets if len(bucket)
    ]
    all_matches = reduce(
        DataFrame.union,
        bucket_matches,
        create_local_dataframe(spark, [], _MATCHES_SCHEMA),
    )
    return aggregate(
        all_matches, [*DOCUMENT_KEY, "item_id"], {"edit_distance": "min(edit_distance)"}
    )


def _scan_for_matches(
    config: ContaminationSearch, texts: DataFrame, pieces: pa.Table
) -> DataFrame:
    offsets, lengths = (
        pieces[name].combine_chunks() for name in ("offsets", "lengths")
    )
    probes = [
        values.to_numpy()
        for values in (
            offsets.value_parent_indices(),
            offsets.flatten(),
            lengths.flatten(),
        )
    ]
    index = ProbeIndex.build(
        pieces["piece"].to_pylist(), config.gram, config.error_rate, probes
    )
    item_ids = pieces["item_id"].combine_chunks()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        for batch in chunk_batches(batches, "text", _CHUNK_BYTES):
            for rows, probe_ids, distances in index.matches(
                [normalizer.fold(text) for text in batch["text"].to_pylist()]
            ):
                # A quoted passage matches at each of its offsets, so emit only the best match per row and piece.
                matches = pa.table(
                    {
                        "row": rows,
                        "piece": index.sources_of(probe_ids),
                        "edits": distances,
                    }
                )
                best_matches = matches.group_by(
                    ["row", "piece"], use_threads=False
                ).aggregate([("edits", "min")])
                columns = {
                    name: batch[name].take(best_matches["row"]) for name in DOCUMENT_KEY
                }
                columns |= {
                    "item_id": item_ids.take(best_matches["piece"]),
                    "edit_distance": best_matches["edits_min"],
                }
                yield from pa.table(columns).to_batches()

    return materialize(texts.mapInArrow(scan_partition, _MATCHES_SCHEMA), "matches")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationSearch | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and the minimum ``edit_distance`` for each row.

    Documents and items with null or empty text never match. Duplicate rows are all returned with the same result.
    An item with a null ID still flags documents but is omitted from ``item_ids``. Texts are never truncated, an
    empty benchmark flags nothing, empty input returns no rows, and other columns are ignored.
    """
    aggregations = {
        "item_ids": "sort_array(collect_set(item_id))",
        "edit_distance": "min(edit_distance)",
    }
    matches = aggregate(
        find_matches(config or ContaminationSearch(), documents, benchmark),
        DOCUMENT_KEY,
        aggregations,
    )
    joined = select_with_key(documents, {"doc_id": "doc_id"}).join(
        matches, list(DOCUMENT_KEY), "left"
    )
    flag_exprs = {
        "contaminated": "edit_distance IS NOT NULL",
        "item_ids": "coalesce(item_ids, array())",
    }
    return with_columns(joined, flag_exprs).select(
        "doc_id", "contaminated", "item_ids", "edit_distance"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationSearch | None = None,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    contaminated_keys = (
        find_matches(config or ContaminationSearch(), documents, benchmark)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return join_on_document_key(
        documents, materialize(contaminated_keys, "leaks"), "left_anti"
    )
