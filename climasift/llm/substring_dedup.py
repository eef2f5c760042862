"""Remove word sequences that already occur in an earlier document, using a count-min sketch as a prefilter."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climasift.llm.arrays import find_true_runs
from climasift.llm.count_min import CountMinSketch
from climasift.llm.repeats import (
    RepeatSearch,
    document_order,
    kept_ranges,
    removed_spans,
)
from climasift.llm.tables import temp_column_name, join_on_document_key
from climasift.llm.units import TokenizedTexts, is_whitespace, split_words

_TYPICAL_WORD_BYTES = 6


@dataclass(frozen=True)
class RepeatedWindowSearch(RepeatSearch):
    """Word-level search that counts every window in the sketch, then groups likely duplicates by exact content."""

    length: int = 13
    gram: int = 5

    def split(self, texts: pa.Array) -> TokenizedTexts:
        return split_words(texts)

    def pieces(self, text: bytes, size: int) -> dict[int, bytes]:
        words = text.split()
        step = size // _TYPICAL_WORD_BYTES
        starts = range(0, max(len(words) - self.length + 1, 1), step)
        return {
            start: b" ".join(words[start : start + step + self.length - 1])
            for start in starts
        }

    def sketch(self, corpus_bytes: int) -> CountMinSketch:
        return CountMinSketch.for_keys(corpus_bytes / _TYPICAL_WORD_BYTES)

    def window_keys(self, tokens: TokenizedTexts) -> np.ndarray:
        return tokens.gram_hashes(self.length)

    def counted_keys(self, tokens: TokenizedTexts) -> np.ndarray:
        return self.window_keys(tokens)[tokens.window_starts(self.length)]

    def spared(
        self, passages: pa.RecordBatch
    ) -> tuple[np.ndarray, TokenizedTexts, np.ndarray]:
        tokens = self.split(passages["content"])
        retain_mask = tokens.window_starts(self.length)
        starts = np.flatnonzero(retain_mask)
        group_ids = (
            tokens.contents(starts, starts + self.length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        doc_ranks = document_order(passages)[tokens.row_of(starts)]
        min_doc_ranks = np.full(len(starts), len(passages))
        np.minimum.at(min_doc_ranks, group_ids, doc_ranks)
        retain_mask[starts] = doc_ranks == min_doc_ranks[group_ids]
        return np.arange(len(passages)), tokens, retain_mask


def remove_repeated_windows(
    documents: DataFrame, search: RepeatedWindowSearch | None = None
) -> DataFrame:
    """Remove every window (13 words by default) that also occurs in a document with a smaller ``doc_id``.

    Returns every input row with the remaining ``text``, plus ``n_words``, ``n_removed`` and ``removed_spans``
    (half-open word offsets), which overwrite existing columns of those names. Duplicates are detected on the
    original input, and repeats within one document are kept. Whitespace between adjacent kept words is preserved.

    A null text stays null and has no words. Rows with the same id and text are treated as one document and get
    the same result. Other rows that share an id are ordered deterministically, and null ids sort last. Texts
    are never truncated, and empty input returns no rows.
    """
    with_spans = join_on_document_key(
        documents, removed_spans(search or RepeatedWindowSearch(), documents)
    )
    cleaned = with_spans.withColumn("text", _remove_spans_column("removed_spans"))
    counts = {name: F.col(f"text.{name}") for name in ("n_words", "n_removed")}
    spans = F.coalesce("removed_spans", F.array())
    return cleaned.withColumns(
        {"text": F.col("text.text").cast("string"), **counts, "removed_spans": spans}
    )


def strip_repeated_windows(
    documents: DataFrame, search: RepeatedWindowSearch | None = None
) -> DataFrame:
    """Like :func:`remove_repeated_windows`, but add no columns and drop rows whose words are all removed."""
    spans_col = temp_column_name(documents)
    spans_df = removed_spans(
        search or RepeatedWindowSearch(), documents
    ).withColumnRenamed("removed_spans", spans_col)
    cleaned = join_on_document_key(documents, spans_df).withColumn(
        "text", _remove_spans_column(spans_col)["text"].cast("string")
    )
    return cleaned.where(f"{spans_col} IS NULL OR text != ''").drop(spans_col)


def _remove_spans_column(spans: str) -> Column:
    # Mark the UDF nondeterministic so the optimizer does not duplicate it into downstream filters and projections.
    remove_udf = F.arrow_udf(
        _remove_spans_batch, "text binary, n_words long, n_removed long"
    ).asNondeterministic()
    return remove_udf(F.col("text").cast("binary"), spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [
        _remove_spans(text.as_py(), removed or [])
        for text, removed in zip(texts, spans.to_pylist(), strict=True)
    ]
    return pa.array(
        rows,
        pa.struct(
            {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        ),
    )


def _remove_spans(
    text: bytes | None, spans: list[dict[str, int]]
) -> tuple[bytes | None, int, int]:
    """Remove the word spans and return the remaining text, the original word count and the removed word count.

    Each gap between kept words becomes a newline if it contained a line break, and a space otherwise.
    """
    starts, ends = find_true_runs(~is_whitespace(np.frombuffer(text or b"", np.uint8)))
    if not spans:
        return text, len(starts), 0
    ranges = [
        (starts[first], ends[stop - 1])
        for first, stop in kept_ranges(spans, len(starts))
    ]
    separators = [
        b"\n" if re.search(b"[\r\n]", text[end:start]) else b" "
        for (_, end), (start, _) in pairwise(ranges)
    ]
    kept_text = b"".join(
        text[start:end] + sep
        for (start, end), sep in zip_longest(ranges, separators, fillvalue=b"")
    )
    return kept_text, len(starts), sum(span["end"] - span["start"] for span in spans)
