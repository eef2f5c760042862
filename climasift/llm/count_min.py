"""A distributed count-min sketch that scales with the data and is never collected on one node.

The sketch is partitioned into slices by key. Each input block sends a sparse partial sketch to each slice.
The slice merges the partial sketches and returns to each block those of its keys that are estimated to occur
more than once. Counts are never underestimated, so no duplicate key is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climasift.llm.arrays import (
    lengths_to_offsets,
    find_equal_runs,
    to_list_array,
    mix64,
)

PART_SCHEMA = "block int, slice int, codes array<int>"
_CODE_BITS = 32


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: ``slices`` slices of ``depth`` rows, with ``2 ** width_bits`` counters per row."""

    slices: int
    depth: int = 3
    width_bits: int = 21

    @classmethod
    def for_keys(cls, expected_keys: float) -> CountMinSketch:
        """Size a sketch at eight counters per key in each row, for a false positive rate of about 0.2%."""
        return cls(max(math.ceil(8 * expected_keys / 2**cls.width_bits), 1))

    def part(self, block_id: int, keys: np.ndarray) -> pa.Table:
        """Build one block's partial sketch, one row per slice. Counts are capped at two to bound the cost of hot keys."""
        addresses = np.sort(self._addresses(keys))
        within_cap = np.ones(len(addresses), bool)
        within_cap[2:] = addresses[2:] != addresses[:-2]
        addresses = addresses[within_cap]
        slices = (addresses >> _CODE_BITS).astype(np.int32)
        starts, lengths = find_equal_runs(slices)
        blocks = np.full(len(starts), block_id, np.int32)
        return pa.table(
            {
                "block": blocks,
                "slice": slices[starts],
                "codes": to_list_array(addresses.astype(np.int32), lengths),
            }
        )

    def repeated(self, partial_sketches: DataFrame) -> DataFrame:
        """Merge the partial sketches of all blocks and filter each to the codes with an estimated count of at least two."""

        def filter_repeated_codes(slice_parts: pa.Table) -> pa.Table:
            block_codes = slice_parts["codes"].combine_chunks()
            codes = block_codes.flatten().to_numpy()
            repeated_indices = np.flatnonzero(self.estimates(codes) > 1)
            lengths = np.diff(
                np.searchsorted(
                    repeated_indices,
                    lengths_to_offsets(block_codes.value_lengths().to_numpy()),
                )
            )
            return slice_parts.drop_columns("codes").append_column(
                "codes", to_list_array(codes[repeated_indices], lengths)
            )

        return (
            partial_sketches.groupBy("slice")
            .applyInArrow(filter_repeated_codes, PART_SCHEMA)
            .where("size(codes) > 0")
        )

    def estimates(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the count of each code in one slice as the minimum of its counters."""
        codes = mix64(codes.astype(np.uint64))
        min_counts = np.full(len(codes), len(codes), np.uint32)
        for multiplier in mix64(np.arange(1, self.depth + 1, dtype=np.uint64)) | 1:
            buckets = ((codes * multiplier) >> (64 - self.width_bits)).view(np.int64)
            counters = np.zeros(2**self.width_bits, np.uint32)
            np.add.at(counters, buckets, np.uint32(1))
            np.minimum(min_counts, counters[buckets], out=min_counts)
        return min_counts

    def read_answers(self, repeated_rows: pa.Table) -> np.ndarray:
        """Convert one block's rows from :meth:`repeated` into the sorted address array used by :meth:`contains`."""
        codes = repeated_rows["codes"].combine_chunks()
        slices = np.repeat(
            repeated_rows["slice"].to_numpy().astype(np.uint64),
            codes.value_lengths().to_numpy(),
        )
        addresses = slices << _CODE_BITS | codes.flatten().to_numpy().view(np.uint32)
        return np.append(np.sort(addresses), np.uint64(2**64 - 1))

    def contains(self, repeated_addresses: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys estimated to occur more than once."""
        starts, lengths = find_equal_runs(keys)
        addresses = self._addresses(keys[starts])
        return np.repeat(
            repeated_addresses[np.searchsorted(repeated_addresses, addresses)]
            == addresses,
            lengths,
        )

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to an address: its slice in the high bits, and the code that selects its counters in the low bits."""
        return mix64(keys) // np.uint64(2**64 // (self.slices << _CODE_BITS) + 1)
