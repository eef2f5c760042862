"""Find duplicate token windows in a corpus without shuffling one row per window.

Candidate windows are bucketed by their minimizer, the minimum hash of the shorter n-grams they contain.
Adjacent windows usually share a minimizer and are shuffled together as one *passage*. Identical windows
always land in the same bucket, where an operator compares their exact content.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climasift.frames import aggregate, aggregate_row, with_columns
from climasift.llm.arrays import (
    run_start_mask,
    chunk_batches,
    find_equal_runs,
    to_list_array,
    find_true_runs,
    chunk_batches_by_key,
)
from climasift.llm.count_min import PART_SCHEMA, CountMinSketch
from climasift.llm.tables import (
    DOCUMENT_KEY,
    select_with_key,
    materialize,
    materialize_lookup,
)
from climasift.llm.units import TokenizedTexts

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_PASSAGES_SCHEMA = (
    "doc_key long, text_key long, start int, end int, bucket long, content binary"
)
_RANGES_SCHEMA = "doc_key long, text_key long, start int, end int"
_CHUNK_BYTES = 2**17
_COMPARE_BATCH_BYTES = 2**19
# Periodic text has the same minimizer throughout, so cap the number of windows per passage.
_MAX_RUN_LENGTH = 256


@dataclass(frozen=True)
class RepeatSearch(ABC):
    """Executor-side logic for finding duplicate windows of ``length`` tokens. Subclasses define what a duplicate is.

    ``gram`` is the initial n-gram length for minimizers, ``block_bytes`` is the amount of text sketched at a time,
    and buckets with more than ``bucket_passages`` passages are split. None of these three affects the result.
    """

    length: int
    gram: int
    block_bytes: int = 4 * 2**20
    bucket_passages: int = 2000

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.length or self.length < 2:
            raise ValueError(
                f"Windows need two units or more and a gram within them, not {self.length}, {self.gram}"
            )

    @abstractmethod
    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize binary texts."""

    @abstractmethod
    def pieces(self, text: bytes, size: int) -> dict[int, bytes]:
        """Split a long text into overlapping chunks of about ``size`` bytes, keyed by token offset.

        Each window appears in exactly one chunk.
        """

    @abstractmethod
    def sketch(self, corpus_bytes: int) -> CountMinSketch:
        """Create a sketch sized for the expected number of keys in a corpus of ``corpus_bytes``."""

    @abstractmethod
    def window_keys(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the key of the window at each position. Identical windows have the same key."""

    @abstractmethod
    def counted_keys(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the keys to count. The key of a duplicate window must occur at least twice across the corpus."""

    @abstractmethod
    def spared(
        self, passages: pa.RecordBatch
    ) -> tuple[np.ndarray, TokenizedTexts, np.ndarray]:
        """Find the retained windows, those that trigger no removal, in a batch of complete buckets.

        Returns the row indices of a subset of the passages, their tokens, and a mask of their retained windows.
        """

    def passages(
        self, texts: pa.RecordBatch, tokens: TokenizedTexts, mask: np.ndarray, gram: int
    ) -> pa.RecordBatch:
        """Group the windows selected by ``mask`` into runs that share a minimizer, and attach their content."""
        windows = np.flatnonzero(mask)
        buckets = tokens.minimizers(self.length, gram)[windows]
        index = np.arange(len(windows))
        run_start = np.maximum.accumulate(
            index * (run_start_mask(buckets) | run_start_mask(windows - index))
        )
        offsets = np.flatnonzero((index - run_start) % _MAX_RUN_LENGTH == 0)
        starts = windows[offsets]
        ends = starts + np.diff(offsets, append=len(windows))
        ranges = _to_document_ranges(texts, tokens, starts, ends).append_column(
            "bucket", pa.array(buckets[offsets].view(np.int64))
        )
        return ranges.append_column(
            "content", tokens.contents(starts, ends + self.length - 1)
        )

    def judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ranges of retained window starts. The input passages must be sorted by bucket."""
        for passages in chunk_batches_by_key(
            batches, "bucket", "content", _COMPARE_BATCH_BYTES
        ):
            rows, tokens, retain_mask = self.spared(passages)
            yield _to_document_ranges(
                passages.take(rows), tokens, *find_true_runs(retain_mask)
            )

    def covered(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert ranges of window starts into the merged token spans that those windows cover."""
        for batch in batches:
            starts = batch["start"].flatten().to_numpy()
            ends = batch["end"].flatten().to_numpy()
            rows = np.repeat(
                np.arange(len(batch)), batch["start"].value_lengths().to_numpy()
            )
            non_empty = starts < ends
            rows = rows[non_empty]
            starts = starts[non_empty]
            ends = ends[non_empty] + (self.length - 1)
            is_new_span = run_start_mask(rows) | (starts > np.roll(ends, 1))
            spans = pa.StructArray.from_arrays(
                [starts[is_new_span], ends[np.roll(is_new_span, -1)]], ["start", "end"]
            )
            document_spans = to_list_array(
                spans, np.bincount(rows[is_new_span], minlength=len(batch))
            )
            yield batch.select(DOCUMENT_KEY).append_column(
                "removed_spans", document_spans
            )


def removed_spans(search: RepeatSearch, documents: DataFrame) -> DataFrame:
    """Return the key and ``removed_spans`` (sorted, maximal, half-open) of each document with text to remove."""
    passages = materialize(_find_candidate_passages(search, documents), "passages")
    buckets = reduce(
        DataFrame.union,
        _split_oversized_buckets(search, passages.where("bucket IS NOT NULL")),
    )
    retained = (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search.judge, _RANGES_SCHEMA)
    )
    # Each retained range lies within a candidate range, so swapping its start and end subtracts it from that range.
    ranges = passages.select(retained.columns).union(
        retained.select(*DOCUMENT_KEY, "end", "start")
    )
    bounds = aggregate(
        ranges,
        DOCUMENT_KEY,
        {name: f"sort_array(collect_list({name}))" for name in ("start", "end")},
    )
    spans = bounds.mapInArrow(
        search.covered, f"doc_key long, text_key long, removed_spans {SPANS_SCHEMA}"
    )
    return materialize(spans.where("size(removed_spans) > 0"), "spans")


def kept_ranges(spans: list[dict[str, int]], num_tokens: int) -> list[tuple[int, int]]:
    """Return the complement of the removed ``spans`` in a text of ``num_tokens`` tokens."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), num_tokens]
    return [
        (start, end) for start, end in zip(starts, ends, strict=True) if start < end
    ]


def _find_candidate_passages(search: RepeatSearch, documents: DataFrame) -> DataFrame:
    """Build the count-min sketch in one pass, then extract the windows with likely duplicate keys in a second."""
    texts = select_with_key(documents, {"start": "0", "content": "binary(text)"}).where(
        f"length(content) >= {search.length}"
    )
    corpus_bytes = aggregate_row(
        texts, {"size": "coalesce(sum(length(content)), 1)"}
    ).size
    sketch = search.sketch(corpus_bytes)
    block_count = math.ceil(corpus_bytes / search.block_bytes)
    blocks = with_columns(
        texts, {"block": f"int(pmod(xxhash64(doc_key, text_key), {block_count}))"}
    )

    def count_keys(block: pa.Table) -> pa.Table:
        keys = [
            search.counted_keys(search.split(chunk["content"]))
            for chunk in _chunk_block(search, block)
        ]
        return sketch.part(block["block"][0].as_py(), np.concatenate(keys))

    def extract_passages(block: pa.Table, estimates: pa.Table) -> pa.Table:
        repeated = sketch.read_answers(estimates)
        passages = []
        for chunk in _chunk_block(search, block):
            tokens = search.split(chunk["content"])
            is_candidate = sketch.contains(
                repeated, search.window_keys(tokens)
            ) & tokens.window_starts(search.length)
            passages.append(search.passages(chunk, tokens, is_candidate, search.gram))
        return _mask_later_duplicates(pa.concat_batches(passages))

    estimates = sketch.repeated(
        blocks.groupBy("block").applyInArrow(count_keys, PART_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(estimates.groupBy("block"))
        .applyInArrow(extract_passages, _PASSAGES_SCHEMA)
    )


def _chunk_block(search: RepeatSearch, block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a block in small chunks, splitting long texts, as intermediate arrays are many times the chunk size."""
    for chunk in chunk_batches(block.to_batches(), "content", _CHUNK_BYTES):
        if len(chunk) > 1:
            yield chunk
            continue
        for start, text in search.pieces(
            chunk["content"][0].as_py(), _CHUNK_BYTES
        ).items():
            yield pa.record_batch(
                {name: chunk[name] for name in DOCUMENT_KEY}
                | {"start": [start], "content": [text]}
            )


def _split_oversized_buckets(
    search: RepeatSearch, passages: DataFrame
) -> Iterator[DataFrame]:
    """Yield passages in buckets of bounded size, deduplicating and rebucketing oversized ones with longer n-grams."""
    gram = search.gram
    while True:
        sizes = aggregate(passages, ["bucket"], {"size": "count(*)"}).where(
            f"size > {search.bucket_passages}"
        )
        oversized = materialize_lookup(sizes, "bucket", "size")
        if not oversized.keys:
            yield passages
            return
        flagged = oversized.join(passages, {"crowded": "true"}, "left")
        yield flagged.where("crowded IS NULL").drop("crowded")
        passages = _keep_earliest_duplicates(flagged.where("crowded").drop("crowded"))
        if gram == search.length:
            # All windows in a bucket are now identical, and few remain after deduplication.
            yield passages
            return
        gram = search.length - (search.length - gram) // 9
        passages = materialize(_rebucket_passages(search, passages, gram), "passages")


def _rebucket_passages(
    search: RepeatSearch, passages: DataFrame, gram: int
) -> DataFrame:
    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "content", _CHUNK_BYTES):
            tokens = search.split(chunk["content"])
            yield search.passages(
                chunk, tokens, tokens.window_starts(search.length), gram
            )

    return passages.mapInArrow(split_passages, _PASSAGES_SCHEMA)


def document_order(passages: pa.RecordBatch) -> np.ndarray:
    """Return the dense rank of each passage's document key."""
    ids, hashes = (passages[name].to_numpy() for name in DOCUMENT_KEY)
    order = np.lexsort((hashes, ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(ids[order]) | run_start_mask(hashes[order]))
    return ranks


def _to_document_ranges(
    texts: pa.RecordBatch, tokens: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert batch-relative token ranges into ranges within their source documents."""
    rows = tokens.row_of(starts)
    offsets = texts["start"].to_numpy()[rows] - tokens.rows[rows]
    ranges = {
        "start": (starts + offsets).astype(np.int32),
        "end": (ends + offsets).astype(np.int32),
    }
    return pa.record_batch(
        {name: texts[name].take(rows) for name in DOCUMENT_KEY} | ranges
    )


def _keep_earliest_duplicates(passages: DataFrame) -> DataFrame:
    """Keep the earliest copies of each duplicate passage: all from the first document, and at least two overall.

    The other copies could never be retained. Spark also applies the rank limit before the shuffle, so a hot
    passage does not skew a single task.
    """
    rank_expr = "rank() OVER (PARTITION BY bucket, content ORDER BY doc_key, text_key)"
    return (
        with_columns(passages, {"place": rank_expr}).where("place <= 2").drop("place")
    )


def _mask_later_duplicates(passages: pa.RecordBatch) -> pa.Table:
    """Apply the rule of :func:`_keep_earliest_duplicates` within one block.

    Later duplicates keep their range, but their bucket and content are set to null.
    """
    content_ids = passages["content"].dictionary_encode().indices.to_numpy()
    doc_ranks = document_order(passages)
    order = np.lexsort((doc_ranks, content_ids))
    run_starts = np.repeat(*find_equal_runs(content_ids[order]))
    is_later_copy = np.empty(len(order), bool)
    is_later_copy[order] = (np.arange(len(order)) > run_starts + 1) & (
        doc_ranks[order] != doc_ranks[order[run_starts]]
    )
    rows = pa.array(np.arange(len(order)), mask=is_later_copy)
    columns = dict(zip(passages.column_names, passages.columns, strict=True))
    return pa.table(
        columns | {name: columns[name].take(rows) for name in ("bucket", "content")}
    )
