"""Extracts the main text of web pages by removing boilerplate shared across pages of the same host.

A host's pages are concatenated into one stream of tag and word tokens. A suffix array over the stream finds long
token sequences that occur on multiple pages. Blocks covered by them are boilerplate; unique runs are kept.

Repetition alone has two failure modes, which markup heuristics correct. It misses reader comments, one-off ads
and the menu of a single-page host, and it would remove an article that was published twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from climasift.frames import aggregate, select, with_columns
from climasift.functions.sql import literal
from climasift.llm import urls
from climasift.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    chunk_batches,
    to_list_array,
    sliding_extremum,
)
from climasift.llm.html_blocks import FURNITURE, UNMARKED, parse_blocks
from climasift.llm.suffix_sort import group_equal_windows
from climasift.llm.tables import materialize_lookup
from climasift.llm.units import split_words

_BLOCKS_SCHEMA = (
    "array<struct<text: string, markup: string, zone: tinyint, container: int>>"
)
_BLOCK_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "markup": pa.string(),
        "zone": pa.int8(),
        "container": pa.int32(),
    }
)
_COUNTS_SCHEMA = "host string, host_pages long, shards long, shard long, size long, sequence long, pages long"


@dataclass(frozen=True)
class HostTemplates:
    """Configuration for boilerplate detection.

    A repeated sequence has at least ``min_tokens`` tokens and occurs on two or more pages. Inside a page body it
    must also be site-wide: present on at least a ``site_share`` fraction of the pages and at least
    ``min_site_pages`` pages. ``use_markup=False`` disables body detection and relies on repetition alone.

    A host that exceeds ``shard_pages`` or ``shard_bytes`` is hash-partitioned into shards of about that size,
    each with its own suffix array. Counts are summed across shards, so both repetition outside page bodies and
    the site-wide threshold are evaluated over the whole host.
    """

    min_tokens: int = 6
    site_share: float = 0.75
    min_site_pages: int = 5
    shard_pages: int = 256
    shard_bytes: int = 16 * 2**20
    use_markup: bool = True


class _Shard:
    """A shard of one host's pages, with suffix-array page counts for each sequence of ``min_tokens`` tokens."""

    def __init__(self, table: pa.Table, config: HostTemplates) -> None:
        self.table, self.templates = table, config
        page_blocks = table["blocks"].combine_chunks()
        self.blocks = page_blocks.flatten()
        self.pages = np.repeat(
            np.arange(len(table)), page_blocks.value_lengths().to_numpy()
        )
        self.sizes = pc.utf8_length(self.blocks.field("text")).to_numpy()

        # The token stream has two rows per block: its tags, followed by its words.
        fields = pa.concat_arrays(
            [self.blocks.field("markup"), self.blocks.field("text")]
        )
        self.stream = split_words(
            fields.take(np.arange(len(fields)).reshape(2, -1).T.ravel()).cast(
                pa.binary()
            )
        )
        self.token_blocks = np.repeat(
            np.arange(len(self.blocks)), np.diff(self.stream.rows[::2])
        )
        token_pages = self.pages[self.token_blocks]
        page_offsets = lengths_to_offsets(np.bincount(token_pages))
        self.starts, self.sequences = group_equal_windows(
            self.stream.numbers(), page_offsets, config.min_tokens
        )
        occurrences = np.sort(self.sequences * len(table) + token_pages[self.starts])
        self.page_counts = np.bincount(
            occurrences[run_start_mask(occurrences)] // len(table)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each distinct sequence, used to identify it across shards."""
        return self.stream.gram_hashes(self.templates.min_tokens)[
            self.starts[run_start_mask(self.sequences)]
        ].view(np.int64)

    def counts(self, sequence_ids: np.ndarray) -> pa.Table:
        """Return this shard's page count for each given sequence, for aggregation across the host's shards."""
        metadata = {
            name: self.table[name][0]
            for name in ("host", "host_pages", "shards", "shard")
        }
        metadata = {
            name: pa.repeat(value, len(sequence_ids))
            for name, value in (metadata | {"size": len(self.table)}).items()
        }
        return pa.table(
            metadata
            | {
                "sequence": self.hashes[sequence_ids],
                "pages": self.page_counts[sequence_ids],
            }
        )


class _ShardLayout(_Shard):
    """A shard with blocks classified as body or non-body. ``site_wide_hashes`` is only used for sharded hosts."""

    def __init__(
        self, table: pa.Table, config: HostTemplates, site_wide_hashes: np.ndarray
    ) -> None:
        super().__init__(table, config)
        if _is_sharded(table):
            is_site_wide = np.isin(self.hashes, site_wide_hashes)
        else:
            is_site_wide = self.page_counts >= max(
                config.min_site_pages, math.ceil(config.site_share * len(table))
            )
        self.site_wide = self._support(is_site_wide + 1) > 1
        self.body, self.allowed = np.zeros(len(self.blocks), bool), np.ones(
            len(self.blocks), bool
        )
        if config.use_markup:
            weights = (
                self.sizes * ~self.site_wide / np.sqrt(self._support(self.page_counts))
            )
            self.body, self.allowed = _find_body_blocks(
                self.blocks, self.pages, weights
            )

    def outer_sequences(self) -> np.ndarray:
        """Return the IDs of the distinct sequences that overlap a non-body block."""
        overlaps_non_body = sliding_extremum(
            np.maximum, ~self.body[self.token_blocks], self.templates.min_tokens
        )
        sequence_ids = self.sequences[overlaps_non_body[self.starts]]
        return sequence_ids[run_start_mask(sequence_ids)]

    def main_texts(self, single_page_hashes: np.ndarray) -> pa.Table:
        """Return each page's main text, given the hashes of non-body sequences found on only one page of the host."""
        page_counts = self.page_counts.copy()
        if _is_sharded(self.table):
            sequence_ids = self.outer_sequences()
            page_counts[sequence_ids] += ~np.isin(
                self.hashes[sequence_ids], single_page_hashes
            )
        is_repeated = self._support(page_counts) > 1
        page_indices = self.pages
        num_pages = len(self.table)
        # A mostly site-wide body is a widely duplicated article, not a template.
        is_duplicate = (
            np.bincount(page_indices, self.body * self.sizes * (self.site_wide - 0.5))[
                page_indices
            ]
            > 0
        )
        keep = np.where(
            self.body, is_duplicate | ~self.site_wide, ~is_repeated & self.allowed
        )

        texts = to_list_array(
            self.blocks.field("text").filter(keep),
            np.bincount(page_indices[keep], minlength=num_pages),
        )
        columns = {
            "page_id": self.table["page_id"],
            "url": self.table["url"],
            "text": pc.binary_join(texts, " "),
        }
        for name, mask in (
            ("n_repeated_chars", is_repeated),
            ("n_marked_chars", ~is_repeated),
        ):
            columns[name] = np.bincount(
                page_indices, self.sizes * (mask & ~keep), num_pages
            ).astype(np.int64)
        return pa.table(columns)

    def _support(self, page_counts: np.ndarray) -> np.ndarray:
        """Return, per block, the largest n such that sequences found on at least n pages cover most of its words."""
        support = np.ones(len(self.stream), np.int64)
        support[self.starts] = page_counts[self.sequences]
        support = sliding_extremum(
            np.maximum, support[::-1], self.templates.min_tokens
        )[::-1]
        lengths = np.diff(self.stream.rows)
        sorted_keys = np.sort(
            np.repeat(np.arange(len(lengths)), lengths) << 32 | support
        )
        return (
            sorted_keys[(self.stream.rows[:-1] + (lengths - 1) // 2)[1::2]] & 0xFFFFFFFF
        )


def _is_sharded(pages: pa.Table) -> bool:
    return len(pages) > 0 and pages["shards"][0].is_valid


def _find_body_blocks(
    blocks: pa.StructArray, pages: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each page's body blocks and for the blocks that markup allows keeping outside the body.

    The body is the article or main element if the page declares one, otherwise its highest-weight container.
    """
    zones = blocks.field("zone").to_numpy()
    containers = blocks.field("container").to_numpy()
    is_content = zones != FURNITURE
    body_zones = np.zeros(pages.max(initial=0) + 1, zones.dtype)
    np.maximum.at(body_zones, pages[is_content], zones[is_content])
    is_unmarked = is_content & (body_zones[pages] == UNMARKED)

    _, container_ids = np.unique(pages << 32 | containers, return_inverse=True)
    weights = np.bincount(container_ids, weights * is_content)[container_ids]
    max_weights = np.zeros(len(body_zones))
    np.maximum.at(max_weights, pages, weights)
    return (
        np.where(
            is_unmarked,
            (weights == max_weights[pages]) & (weights > 0),
            zones == body_zones[pages],
        ),
        is_unmarked,
    )


def extract_main_text(
    pages: DataFrame, config: HostTemplates | None = None
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``n_repeated_chars`` counts the characters removed as repeated, and ``n_marked_chars`` the additional characters
    removed based on markup. Null HTML yields empty text. URLs without a host are grouped as one host. Duplicate rows
    are treated as copies of a page, and each keeps its article. Pages are never truncated, empty input returns no
    rows, and other columns are ignored.
    """
    config = config or HostTemplates()
    by_shard = assign_shards(pages, config).groupBy("host", "shard")

    def count_outer_sequences(shard: pa.Table, site_wide: pa.Table) -> pa.Table:
        if not _is_sharded(shard):
            return pa.table({})
        layout = _ShardLayout(shard, config, site_wide["sequence"].to_numpy())
        return layout.counts(layout.outer_sequences())

    def extract_shard_text(shard: pa.Table, sequence_flags: pa.Table) -> pa.Table:
        if not len(shard):
            return pa.table({})
        hashes = sequence_flags["sequence"].to_numpy()
        is_site_wide = sequence_flags["site_wide"].to_numpy()
        return _ShardLayout(shard, config, hashes[is_site_wide]).main_texts(
            hashes[~is_site_wide]
        )

    site_wide = _find_site_wide_sequences(by_shard, config)
    shard_counts = by_shard.cogroup(site_wide.groupBy("host", "shard")).applyInArrow(
        count_outer_sequences, _COUNTS_SCHEMA
    )
    totals = aggregate(
        shard_counts,
        ["host", "sequence"],
        {"pages": "sum(pages)", "shard": "min(shard)"},
    )
    # Only non-body sequences found on a single page are sent back, each to the one shard that contains it.
    sequence_flags = (
        totals.where("pages = 1")
        .selectExpr("host", "shard", "sequence", "false AS site_wide")
        .union(site_wide)
    )
    schema = "page_id long, url string, text string, n_repeated_chars long, n_marked_chars long"
    texts = by_shard.cogroup(sequence_flags.groupBy("host", "shard")).applyInArrow(
        extract_shard_text, schema
    )
    return texts.selectExpr(
        *texts.columns[:3], "bigint(length(text)) AS n_chars", *texts.columns[3:]
    )


def _find_site_wide_sequences(
    by_shard: GroupedData, config: HostTemplates
) -> DataFrame:
    """Return the site-wide sequences for every shard of a sharded host, using exact host-level page counts.

    In the first pass, each shard emits the sequences that reach half the required fraction of its pages. This
    gives an upper bound on each sequence's total and leaves roughly a few pages' worth of candidates. The second
    pass counts those candidates in all shards.
    """
    candidate_share = config.site_share / 2

    def find_candidates(pages: pa.Table) -> pa.Table:
        if not _is_sharded(pages):
            return pa.table({})
        shard = _Shard(pages, config)
        return shard.counts(
            np.flatnonzero(shard.page_counts >= candidate_share * len(pages))
        )

    def count_candidates(pages: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(pages) or not len(candidates):
            return pa.table({})
        shard = _Shard(pages, config)
        return shard.counts(
            np.flatnonzero(np.isin(shard.hashes, candidates["sequence"].to_numpy()))
        )

    def filter_by_threshold(counts: DataFrame, total_expr: str) -> DataFrame:
        totals = aggregate(
            counts, ["host", "host_pages", "shards", "sequence"], {"pages": total_expr}
        )
        threshold_expr = f"greatest({config.min_site_pages}, ceil({literal(float(config.site_share))} * host_pages))"
        shard_expr = "explode(sequence(0L, shards - 1)) AS shard"
        return totals.where(f"pages >= {threshold_expr}").selectExpr(
            "host", shard_expr, "sequence", "true AS site_wide"
        )

    upper_bound_expr = (
        f"sum(pages) + ceil({literal(candidate_share)} * (host_pages - sum(size)))"
    )
    candidates = filter_by_threshold(
        by_shard.applyInArrow(find_candidates, _COUNTS_SCHEMA), upper_bound_expr
    )
    exact_counts = by_shard.cogroup(candidates.groupBy("host", "shard")).applyInArrow(
        count_candidates, _COUNTS_SCHEMA
    )
    return filter_by_threshold(exact_counts, "sum(pages)")


def assign_shards(pages: DataFrame, config: HostTemplates) -> DataFrame:
    """Compute each page's ``blocks``, ``host`` and ``shard``.

    The shard hash includes the content, so pages with duplicate or null IDs and URLs are still distributed.
    """
    pages = select(
        pages,
        [],
        {"page_id": "bigint(page_id)", "url": "string(url)", "html": "binary(html)"},
    )
    pages = with_columns(pages, {"host": urls.host("url")})
    num_shards_expr = f"greatest(count(*) / {config.shard_pages}, sum(length(html)) / {config.shard_bytes})"
    host_stats = aggregate(
        pages, ["host"], {"pages": "count(*)", "shards": f"ceil({num_shards_expr})"}
    )

    # Parse pages in their input partitions so that only their visible text is shuffled.
    parsed = pages.mapInArrow(
        _parse_pages, f"page_id long, url string, host string, blocks {_BLOCKS_SCHEMA}"
    )
    sharded_hosts = materialize_lookup(host_stats.where("shards > 1"), "host", "pages")
    parsed = sharded_hosts.join(
        parsed, {"shards": "shards", "host_pages": "pages"}, "left"
    )
    return with_columns(
        parsed, {"shard": "pmod(xxhash64(page_id, url, blocks), coalesce(shards, 1))"}
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "html", 2**20):
        blocks = [
            parse_blocks((page or b"").decode("utf-8-sig", "replace"))
            for page in batch["html"].to_pylist()
        ]
        yield batch.drop_columns("html").append_column(
            "blocks", pa.array(blocks, pa.list_(_BLOCK_ARROW_TYPE))
        )
