"""Approximate matching of many short probes in a text using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

If a probe of m characters matches with at most k edits, at least m + 1 - q(k + 1) of its q-grams remain
intact, on at most k + 1 adjacent diagonals. Diagonal bands with fewer shared q-grams cannot contain a
match; the few remaining candidates are verified by alignment.

Probes are substrings of longer sources. They can overlap freely, as each source q-gram is indexed only once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from climasift.llm.arrays import (
    lengths_to_offsets,
    find_equal_runs,
    slice_by_size,
    expand_ranges,
)
from climasift.llm.units import window_starts

_BASE = 0x9E3779B1
_SPACE = ord(" ")
# Padding character between texts. Normalization never produces it.
_GAP = 0
# Index of the half-band at diagonal zero. Negative diagonals map to lower indices.
_MAIN_HALF = 2**31
_HITS_AT_ONCE = 2**20
_OFFSETS_AT_ONCE = 2**19
_BANDS_AT_ONCE = 2**12


class TextNormalizer:
    """Normalizes case, punctuation and whitespace. Expensive to construct, so create only one per task."""

    def __init__(self) -> None:
        self._table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
        alphanumerics = np.flatnonzero(
            np.strings.isalnum(np.arange(len(self._table), dtype=np.uint32).view("U1"))
        )
        self._table[alphanumerics] = [
            ord(chr(code_point).lower()[0]) for code_point in alphanumerics.tolist()
        ]

    def fold(self, text: bytes | None) -> np.ndarray:
        """Convert UTF-8 text to lowercase code points, collapsing each non-alphanumeric run to one space."""
        decoded = (text or b"").decode(errors="replace").replace("ß", "ss")
        points = self._table.take(np.frombuffer(decoded.encode("utf-32-le"), np.uint32))
        keep_mask = points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        return points[keep_mask]


def _qgram_hashes(points: np.ndarray, q: int) -> np.ndarray:
    """Compute a 32-bit hash of each q-gram by recursively combining the hashes of its halves."""
    if q == 1:
        return points * np.uint32(_BASE)
    half_q = q // 2
    half_hashes = _qgram_hashes(points, half_q)
    hashes = (
        half_hashes[:-half_q] * np.uint32(pow(_BASE, half_q, 2**32))
        + half_hashes[half_q:]
    )
    return (hashes[:-1] + points[q - 1 :]) * np.uint32(_BASE) if q % 2 else hashes


def _min_required_hits(
    lengths: np.ndarray, max_edits: np.ndarray, q: int
) -> np.ndarray:
    return lengths + 1 - q * (max_edits + 1)


@dataclass(frozen=True)
class ProbeIndex:
    """A hash index of the q-grams of normalized sources. Collisions can add candidates but never drop a match."""

    gram: int
    step: int
    """Bands start every ``step`` diagonals and are ``2 * step`` diagonals wide."""
    longest: int
    points: np.ndarray
    """The concatenated code points of all sources."""
    bounds: np.ndarray
    least_hits: np.ndarray
    """Per source, the minimum number of shared q-grams needed for any of its probes to match."""
    starts: np.ndarray
    """The start offset of each probe in ``points``, in ascending order."""
    lengths: np.ndarray
    budgets: np.ndarray
    slot_bits: int
    occupied: np.ndarray
    slot_bounds: np.ndarray
    entry_sources: np.ndarray
    entry_offsets: np.ndarray

    @classmethod
    def build(
        cls,
        sources: Sequence[str],
        q: int,
        error_rate: float,
        probes: Sequence[np.ndarray] | None = None,
    ) -> ProbeIndex:
        """Index probes of at least ``q`` characters, capping their edit budgets so that the q-gram lemma holds.

        ``probes`` holds source indices, offsets and lengths, sorted by source and offset. By default, each source
        is a single probe.
        """
        source_lengths = np.array([len(source) for source in sources])
        source_ids, offsets, lengths = probes or (
            np.arange(len(source_lengths)),
            0,
            source_lengths,
        )
        max_edits = np.minimum(
            np.floor(lengths * error_rate + 1e-9).astype(np.int64), lengths // q - 1
        )
        points = np.frombuffer("".join(sources).encode("utf-32-le"), np.uint32)
        bounds = lengths_to_offsets(source_lengths)
        min_hits = source_lengths.copy()
        np.minimum.at(min_hits, source_ids, _min_required_hits(lengths, max_edits, q))
        probe_arrays = (
            (bounds[source_ids] + offsets).astype(np.int32),
            lengths.astype(np.int16),
            max_edits.astype(np.int16),
        )

        qgram_starts = np.flatnonzero(window_starts(bounds, q))
        slot_bits = min((16 * len(qgram_starts)).bit_length(), 24)
        slots = _qgram_hashes(points, q)[qgram_starts] >> (32 - slot_bits)
        sizes = np.bincount(slots, minlength=2**slot_bits)
        entries = qgram_starts[np.argsort(slots)]
        entry_sources = np.repeat(np.arange(len(source_lengths)), source_lengths)[
            entries
        ]
        table = (
            values.astype(np.int32)
            for values in (
                lengths_to_offsets(sizes),
                entry_sources,
                entries - bounds[entry_sources],
            )
        )
        step = int(max_edits.max()) + 1
        max_length = int(lengths.max())
        return cls(
            q,
            step,
            max_length,
            points,
            bounds,
            min_hits,
            *probe_arrays,
            slot_bits,
            sizes > 0,
            *table,
        )

    def sources_of(self, probes: np.ndarray) -> np.ndarray:
        """Return the source index of each probe."""
        return np.searchsorted(self.bounds, self.starts[probes], "right") - 1

    def matches(
        self, texts: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search normalized texts, yielding text indices, probe indices and edit distances of matches within budget."""
        # The padding is wide enough that no band can span two texts.
        padding = np.full(self.longest + 2 * self.step, _GAP, np.uint32)
        points = np.concatenate(
            [padding, *(segment for text in texts for segment in (text, padding))]
        )
        text_ends = np.cumsum([len(text) + len(padding) for text in texts])
        for hits in self._shared_grams(points):
            for probes, diagonals in self._promising_bands(*hits):
                for start in range(0, len(probes), _BANDS_AT_ONCE):
                    chunk = slice(start, start + _BANDS_AT_ONCE)
                    bands, distances = self._align(
                        points, probes[chunk], diagonals[chunk]
                    )
                    yield np.searchsorted(
                        text_ends, diagonals[chunk][bands], "right"
                    ), probes[chunk][bands], distances

    def _shared_grams(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the packed (source, half-band) key and the source offset of each q-gram hit, in chunks."""
        slots = _qgram_hashes(points, self.gram) >> (32 - self.slot_bits)
        positions = np.flatnonzero(self.occupied.take(slots))
        positions = positions[points[positions] != _GAP]
        slot_starts = self.slot_bounds[slots[positions]]
        sizes = self.slot_bounds[slots[positions] + 1] - slot_starts
        for chunk in slice_by_size(sizes, _HITS_AT_ONCE):
            # Overlap chunks by the maximum band span, so that each band is fully contained in at least one.
            chunk = slice(chunk.start, chunk.stop + self.longest + 2 * self.step)
            entries = expand_ranges(slot_starts[chunk], sizes[chunk])
            offsets = self.entry_offsets[entries]
            half_bands = (
                np.repeat(positions[chunk], sizes[chunk]) - offsets
            ) // self.step + _MAIN_HALF
            yield self.entry_sources[entries].astype(
                np.int64
            ) << 32 | half_bands, offsets

    def _promising_bands(
        self, hit_keys: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe and first diagonal of each band with enough hits to satisfy the q-gram lemma."""
        order = np.argsort(hit_keys)
        hit_keys = hit_keys[order]
        offsets = offsets[order]
        run_starts, counts = find_equal_runs(hit_keys)
        unique_keys = hit_keys[run_starts]
        # The first hit of a match may lie in either half of its band.
        next_counts = np.where(
            np.roll(unique_keys, -1) == unique_keys + 1, np.roll(counts, -1), 0
        )
        min_hits = self.least_hits[unique_keys >> 32]
        bands = np.union1d(
            unique_keys[counts + next_counts >= min_hits],
            unique_keys[counts >= min_hits] - 1,
        )

        band_starts = np.searchsorted(hit_keys, bands)
        sizes = np.searchsorted(hit_keys, bands + 2) - band_starts
        source_lengths = self.bounds[(bands >> 32) + 1] - self.bounds[bands >> 32]
        for chunk in slice_by_size(source_lengths, _OFFSETS_AT_ONCE):
            yield self._probes_along(
                bands[chunk],
                sizes[chunk],
                offsets[expand_ranges(band_starts[chunk], sizes[chunk])],
            )

    def _probes_along(
        self, bands: np.ndarray, sizes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the q-gram lemma to each probe in the source-level bands, given each band's hit offsets."""
        source_starts = self.bounds[bands >> 32]
        band_ids = np.arange(len(bands))
        hits = np.sort(np.repeat(band_ids << 32 | source_starts, sizes) + offsets)
        hit_bounds = lengths_to_offsets(sizes)
        min_hits = self.least_hits[bands >> 32]
        min_starts = np.maximum(
            (hits[hit_bounds[:-1] + min_hits - 1] & 0xFFFFFFFF)
            + self.gram
            - self.longest,
            source_starts,
        )
        max_starts = hits[hit_bounds[1:] - min_hits] & 0xFFFFFFFF
        first_probes = np.searchsorted(self.starts, min_starts.astype(np.int32))
        counts = np.maximum(
            np.searchsorted(self.starts, max_starts.astype(np.int32), "right")
            - first_probes,
            0,
        )

        probes = expand_ranges(first_probes, counts)
        band_ids = np.repeat(band_ids, counts)
        starts = band_ids << 32 | self.starts[probes]
        lengths = self.lengths[probes]
        hit_counts = np.searchsorted(
            hits, starts + lengths - self.gram, "right"
        ) - np.searchsorted(hits, starts)
        is_candidate = hit_counts >= _min_required_hits(
            lengths, self.budgets[probes], self.gram
        )
        diagonals = ((bands & 0xFFFFFFFF) - _MAIN_HALF) * self.step - source_starts
        return (
            probes[is_candidate],
            diagonals[band_ids[is_candidate]] + self.starts[probes[is_candidate]],
        )

    def _align(
        self, points: np.ndarray, probes: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run banded semi-global alignment and return the bands that match within budget, with their edit distances."""
        width = 2 * self.step
        bands = np.arange(len(probes))
        distances = np.full(len(probes), np.iinfo(np.int16).max)
        text = points.take(
            diagonals + np.arange(self.longest + width)[:, None], mode="clip"
        )
        patterns = self.points.take(
            self.starts[probes] + np.arange(self.longest)[:, None], mode="clip"
        )
        lengths = self.lengths[probes]
        costs = np.zeros((width, len(probes)), np.int16)
        insertion_shifts = [2**power for power in range((width - 1).bit_length())]
        for row in range(self.longest):
            deletion_costs = costs[1:] + 1
            costs += text[:width] != patterns[0]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for shift in insertion_shifts:
                np.minimum(costs[shift:], costs[:-shift] + shift, out=costs[shift:])
            is_done = lengths == row + 1
            distances[bands[is_done]] = costs[:, is_done].min(axis=0)
            text, patterns = text[1:], patterns[1:]
            if row % 8 == 7:
                is_active = (costs.min(axis=0) <= self.budgets[probes[bands]]) & (
                    lengths > row + 1
                )
                state = (bands, text, patterns, lengths, costs)
                bands, text, patterns, lengths, costs = (
                    values.compress(is_active, axis=-1) for values in state
                )
                if not len(bands):
                    break
        matched_bands = np.flatnonzero(distances <= self.budgets[probes])
        return matched_bands, distances[matched_bands]
