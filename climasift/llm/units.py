"""Represents a batch of texts as a flat sequence of byte or word tokens."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from climasift.llm.arrays import sliding_extremum

# The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE = ord(" ")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts stored in a flat byte buffer.

    Token ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and text ``t`` spans tokens ``[rows[t], rows[t + 1])``.
    """

    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.rows, positions, "right") - 1

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return a mask of start positions where a window of ``window_size`` tokens fits within one text."""
        return window_starts(self.rows, window_size)

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each token range ``[start, end)``."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.bounds[starts].tolist(), self.bounds[ends].tolist(), strict=True
        )
        return pa.array([data[start:end] for start, end in byte_ranges], pa.binary())

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the tokens as integer IDs. Two tokens share an ID if and only if they are equal."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Return the polynomial hash of the n-gram starting at each position, or zero if too few tokens remain."""
        prefix_hashes, shift_factors = self._prefix_sums
        hashes = np.zeros(len(self), np.uint64)
        count = max(len(self) - ngram_size + 1, 0)
        np.multiply(
            prefix_hashes[ngram_size:] - prefix_hashes[:count],
            shift_factors[:count],
            out=hashes[:count],
        )
        return hashes

    def minimizers(self, window_size: int, ngram_size: int) -> np.ndarray:
        """Return the minimum n-gram hash of the window at each position. Equal windows have equal minimizers."""
        return sliding_extremum(
            np.minimum, self.gram_hashes(ngram_size), window_size - ngram_size + 1
        )

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """The prefix hash at each token boundary, and the factor that shifts a hash from there to offset zero."""
        num_bytes = len(self.data)
        powers = np.cumprod(np.full(num_bytes + 1, _HASH_BASE, np.uint64))
        prefix_hashes = np.zeros(num_bytes + 1, np.uint64)
        np.cumsum(powers[:num_bytes] * self.data, out=prefix_hashes[1:])
        return prefix_hashes[self.bounds], powers[::-1][self.bounds] * np.uint64(
            pow(_HASH_BASE, -num_bytes, 2**64)
        )


def window_starts(row_offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of start positions where ``window_size`` tokens fit between consecutive ``row_offsets``."""
    sizes = np.diff(row_offsets)
    num_windows = np.maximum(sizes - window_size + 1, 0)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([num_windows, sizes - num_windows]).ravel(),
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == _SPACE) | (data >= ord("\t")) & (data <= ord("\r"))


def _flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(texts: pa.Array) -> TokenizedTexts:
    """Tokenize binary texts into single bytes. The input must not contain nulls."""
    data, offsets = _flatten(texts)
    return TokenizedTexts(data, np.arange(len(data) + 1), offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize binary texts into words, each with exactly one trailing space. The input must not contain nulls."""
    empty = pa.scalar(b"", texts.type)
    space = pa.scalar(b" ", texts.type)
    data, offsets = _flatten(pc.binary_join_element_wise(texts, empty, space))
    is_space = is_whitespace(data)
    is_word_end = is_space & ~np.roll(is_space, 1)
    words = np.where(is_space, np.uint8(_SPACE), data)[is_word_end | ~is_space]
    bounds = np.concatenate([[0], np.flatnonzero(words == _SPACE) + 1])
    return TokenizedTexts(
        words, bounds, np.searchsorted(np.flatnonzero(is_word_end), offsets)
    )
