"""A journal of numbered JSON records in a folder, holding the small amount of state needed to resume a job."""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from climasift import storage

log = logging.getLogger(__name__)

Record = dict[str, Any]


@dataclass(frozen=True)
class Journal:
    """A single-writer log of records with consecutive sequence numbers starting at 0 or 1."""

    spark: SparkSession
    folder: str

    def write(self, seq_no: int, record: Record) -> None:
        """Write a record, overwriting any existing record with the same sequence number."""
        storage.write_json_atomic(self.spark, self._path(seq_no), record)

    def latest(self, before: int | None = None) -> tuple[int, Record] | None:
        """Return ``(seq_no, record)`` for the latest valid record, optionally numbered below ``before``."""
        for seq_no in reversed(
            range(self._first_unused() if before is None else before)
        ):
            record = None if self._is_unused(seq_no) else self._read(seq_no)
            if record is not None:
                return seq_no, record
        return None

    def _first_unused(self) -> int:
        """Find the next unused sequence number.

        Uses binary search because a long-running stream's folder is too large to list in every batch.
        """
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_unused
        )

    def _is_unused(self, seq_no: int) -> bool:
        return not storage.exists(self.spark, self._path(seq_no))

    def _read(self, seq_no: int) -> Record | None:
        try:
            return json.loads(storage.read_text(self.spark, self._path(seq_no)))
        except ValueError:
            log.warning("Ignoring the half-written record %s", self._path(seq_no))
            return None

    def _path(self, seq_no: int) -> str:
        return f"{self.folder}/{seq_no:010d}.json"
