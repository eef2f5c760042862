"""Remove every long byte string that occurs more than once in a corpus, using suffix arrays.

The suffix array is built per bucket. Each string is bucketed by one of its q-grams, the anchor. A bucket
whose anchor occurs only once cannot contain duplicates, so only the other buckets are shuffled. Each task
then sorts the suffixes in its buckets by bucket-pointer refinement.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climasift.llm.arrays import sliding_extremum
from climasift.llm.count_min import CountMinSketch
from climasift.llm.repeats import RepeatSearch, kept_ranges, removed_spans
from climasift.llm.suffix_sort import group_equal_windows
from climasift.llm.tables import join_on_document_key
from climasift.llm.units import TokenizedTexts, split_bytes


@dataclass(frozen=True)
class RepeatedStringSearch(RepeatSearch):
    """Byte-level search where a string is a duplicate if it equals an adjacent one in its bucket's suffix array."""

    length: int = 200
    gram: int = 64

    def split(self, texts: pa.Array) -> TokenizedTexts:
        return split_bytes(texts)

    def pieces(self, text: bytes, size: int) -> dict[int, bytes]:
        starts = range(0, max(len(text) - self.length + 1, 1), size)
        return {start: text[start : start + size + self.length - 1] for start in starts}

    def sketch(self, corpus_bytes: int) -> CountMinSketch:
        return CountMinSketch.for_keys(2 * corpus_bytes / (self.length - self.gram + 2))

    def window_keys(self, tokens: TokenizedTexts) -> np.ndarray:
        return tokens.minimizers(self.length, self.gram)

    def counted_keys(self, tokens: TokenizedTexts) -> np.ndarray:
        hashes = tokens.gram_hashes(self.gram)
        grams_per_window = self.length - self.gram + 1
        minimizers = sliding_extremum(
            np.minimum, hashes, grams_per_window
        ) * tokens.window_starts(self.length)
        # A q-gram is an anchor if it has the minimum hash, ties included, in any window that contains it.
        return hashes[
            hashes
            == sliding_extremum(np.maximum, minimizers[::-1], grams_per_window)[::-1]
        ]

    def spared(
        self, passages: pa.RecordBatch
    ) -> tuple[np.ndarray, TokenizedTexts, np.ndarray]:
        # Sort each distinct passage once, weighted by its count. Buckets with only duplicates have nothing to retain.
        content_ids = passages["content"].dictionary_encode().indices.to_numpy()
        _, rows, counts = np.unique(content_ids, return_index=True, return_counts=True)
        buckets = passages["bucket"].to_numpy()[rows]
        needs_sort = np.isin(buckets, buckets[counts == 1])
        rows = rows[needs_sort]
        counts = counts[needs_sort]

        tokens = self.split(passages["content"].take(rows))
        starts, group_ids = group_equal_windows(tokens.data, tokens.rows, self.length)
        retain_mask = np.zeros(len(tokens), bool)
        retain_mask[starts] = (
            np.bincount(group_ids, np.repeat(counts, np.diff(tokens.rows))[starts])[
                group_ids
            ]
            == 1
        )
        return rows, tokens, retain_mask


def remove_repeated_strings(
    documents: DataFrame, search: RepeatedStringSearch | None = None
) -> DataFrame:
    """Remove every substring (200 UTF-8 bytes by default) that also occurs at another position in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never span
    documents. Returns every input row with ``kept_bytes`` and ``removed_spans`` (maximal, half-open byte
    ranges), which overwrite existing columns of those names. ``kept_bytes`` is binary because a span boundary
    can fall inside a multi-byte character.

    Null texts are treated as empty. Duplicate rows count as repeats, and ids, null or not, do not affect the result.
    Texts are never truncated, and empty input returns no rows.
    """
    with_spans = join_on_document_key(
        documents, removed_spans(search or RepeatedStringSearch(), documents)
    )
    kept_bytes = F.arrow_udf(_remove_spans_batch, "binary")(
        F.col("text").cast("binary"), "removed_spans"
    )
    return with_spans.withColumns(
        {
            "kept_bytes": kept_bytes,
            "removed_spans": F.coalesce("removed_spans", F.array()),
        }
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts, spans.to_pylist(), strict=True)
    return pa.array(
        [_remove_spans(text.as_py() or b"", removed or []) for text, removed in rows],
        pa.binary(),
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    return b"".join(text[start:end] for start, end in kept_ranges(spans, len(text)))
