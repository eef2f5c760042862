"""Read a folder of text files line by line, preserving each line's source file and order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import DataFrame, SparkSession

from climasift import storage
from climasift.frames import aggregate, aggregate_row, select, with_columns
from climasift.functions import sql
from climasift.functions.sql import literal
from climasift.operators.lookup import Lookup
from climasift.session import TEXT_SPLIT_SETTINGS, default_settings
from climasift.sources import stores

# Sorting the result of ``with_positions`` by these columns gives file order, then line order.
LINE_ORDER = ("file_path", "split_start", "position")

# Metadata and temporary files written by Spark, Hadoop and this library. All other files are input.
_METADATA_FILE_PATTERN = (
    r"(^|/)(_SUCCESS|\.[^/]*\.crc|\.draft-[0-9a-f]{32}|_temporary/\d+/.*"
    r"|_stats/(mean\.csv|std\.csv|run_report\.json)|_sources/part-[^/]*\.parquet)$"
)
# Paths that Spark's readers skip or cannot open.
_IS_HIDDEN_PATH = "file_path RLIKE " + literal(r"(^|/)[_.]|:|\._COPYING_")


@dataclass(frozen=True)
class TextFolder:
    """The files under ``root`` with the suffix ``ending``, including hidden files. ``root`` may be a single file.

    ``only`` restricts the selection to a few relative paths. Large files are split across tasks.
    """

    spark: SparkSession
    root: str
    ending: str = ""
    recursive: bool = True
    only: tuple[str, ...] | None = None

    def files(self) -> DataFrame:
        """List the relative ``file_path`` and ``size`` of every file, including empty ones. Runs on the executors."""
        root_uri = storage.qualified_uri(self.spark, self.root)
        base_uri = self._base

        def list_root(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, path = stores.resolve_filesystem(root_uri)
            selector = (
                FileSelector(path, allow_not_found=True)
                if root_uri == base_uri
                else [path]
            )
            yield _build_listing_batch(
                fs.get_file_info(selector), stores.resolve_filesystem(base_uri)[1]
            )

        def list_subfolders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = stores.resolve_filesystem(base_uri)
            for batch in batches:
                yield batch
                for folder in (
                    batch["file_path"].filter(batch["size"].is_null()).to_pylist()
                ):
                    yield from (
                        _build_listing_batch(entries, path)
                        for entries in stores.walk(fs, f"{path}/{folder}")
                    )

        entries = self.spark.range(1, numPartitions=1).mapInArrow(
            list_root, "file_path string, size bigint"
        )
        if self.recursive:
            entries = _spread(entries).mapInArrow(list_subfolders, entries.schema)
        is_input = f"endswith(file_path, {literal(self.ending)}) AND NOT file_path RLIKE {literal(_METADATA_FILE_PATTERN)}"
        return entries.where(f"size IS NOT NULL AND {is_input} AND {self._is_chosen}")

    def first_lines(self) -> DataFrame:
        """Return :meth:`files` with the columns added by :func:`with_first_lines`."""
        return with_first_lines(self.files(), self._base)

    def lines(self, files: DataFrame, skip_damage: bool = False) -> DataFrame:
        """Read every line in the folder, given the listing from :meth:`files`.

        Each row has ``file_path``, ``split_start`` (the offset of its file split), ``line_text``, ``is_utf8`` and
        ``line_bytes``, which includes a line feed. With ``skip_damage``, a failed read stops early without raising,
        which can be detected by summing the file's ``line_bytes``.

        Uses Spark's text reader, falling back to Arrow only for files that Spark skips or cannot open.
        """
        options = {
            "ignoreCorruptFiles": skip_damage,
            "ignoreMissingFiles": skip_damage,
            "lineSep": "\n",
        }
        # Recursive lookup also disables partition discovery for folders named "key=value".
        reader = self.spark.read.options(
            **options, pathGlobFilter=f"*{self.ending}", recursiveFileLookup=True
        )
        roots = (
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.root)]
            if storage.exists(self.spark, self.root)
            else []
        )
        scan_exprs = {
            "file_path": self._relative_path,
            "split_start": "_metadata.file_block_start",
            "value": "value",
        }
        scan = select(reader.text(roots), [], scan_exprs).where(self._is_chosen)

        hidden_files = files.where(f"size > 0 AND {_IS_HIDDEN_PATH}")
        if size := aggregate_row(hidden_files, {"size": "sum(size)"}).size:
            scan = scan.where(f"NOT {_IS_HIDDEN_PATH}").union(
                self._read_concealed(hidden_files, size, skip_damage)
            )
        return _split_at_carriage_returns(scan)

    @cached_property
    def _base(self) -> str:
        """The URI of the folder that paths are relative to."""
        uri = storage.qualified_uri(self.spark, self.root)
        return uri.rpartition("/")[0] if storage.is_file(self.spark, self.root) else uri

    @property
    def _relative_path(self) -> str:
        uri = "_metadata.file_path"
        prefix = self._base.partition(":")[2].removeprefix("//") + "/"
        encoded_path = (
            f"substring({uri}, locate({literal(prefix)}, {uri}) + {len(prefix)})"
        )
        return f"IF(contains({uri}, '%'), url_decode(replace({encoded_path}, '+', '%2B')), {encoded_path})"

    @property
    def _is_chosen(self) -> str:
        if self.only is not None:
            return f"file_path IN ({', '.join(map(literal, (*self.only, '')))})"
        return "true" if self.recursive else "NOT contains(file_path, '/')"

    def _read_concealed(
        self, files: DataFrame, size: int, skip_damage: bool
    ) -> DataFrame:
        base_uri = self._base
        split_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        step = f"IF(file_path RLIKE {literal(stores.COMPRESSED_FILE_PATTERN)}, {2**62}, {split_bytes})"
        splits = select(
            files,
            ["file_path"],
            {"step": step, "start": f"explode(sequence(0, size - 1, {step}))"},
        )

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = stores.resolve_filesystem(base_uri)
            for path, step, start in (
                split.values() for batch in batches for split in batch.to_pylist()
            ):
                try:
                    for lines in stores.read_lines(
                        fs, f"{root}/{path}", start, start + step
                    ):
                        columns = [
                            pa.repeat(path, len(lines)),
                            np.full(len(lines), start),
                            lines,
                        ]
                        yield pa.record_batch(
                            columns, ["file_path", "split_start", "value"]
                        )
                except OSError:
                    if not skip_damage:
                        raise

        repartitioned = _spread(splits, math.ceil(size / split_bytes))
        lines = repartitioned.mapInArrow(
            read_splits, "file_path string, split_start bigint, value binary"
        )
        return with_columns(lines, {"value": "string(value)"})


def with_first_lines(files: DataFrame, base_uri: str | None = None) -> DataFrame:
    """Add ``first_line`` (the first non-blank line) and ``starts_with_mark`` (BOM flag) without reading further.

    ``file_path`` is relative to ``base_uri`` if given, otherwise a full URI. Both added columns are null for
    unreadable files.
    """

    def read_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = stores.resolve_filesystem(base_uri) if base_uri else (None, None)
        for batch in filter(len, batches):
            results = []
            for path in batch["file_path"].to_pylist():
                try:
                    results.append(
                        stores.first_line(
                            *(
                                (fs, f"{root}/{path}")
                                if base_uri
                                else stores.resolve_filesystem(path)
                            )
                        )
                    )
                except OSError:
                    results.append((None, None))
            bom_flags, lines = zip(*results, strict=True)
            flagged_batch = batch.append_column(
                "starts_with_mark", pa.array(bom_flags, pa.bool_())
            )
            yield flagged_batch.append_column(
                "first_line", pa.array(lines, pa.binary())
            )

    first_lines = _spread(files).mapInArrow(
        read_first_lines,
        f"{files.schema.toDDL()}, starts_with_mark boolean, first_line binary",
    )
    return with_columns(
        first_lines, {"first_line": "make_valid_utf8(string(first_line))"}
    )


def _build_listing_batch(entries: Iterable[FileInfo], base_path: str) -> pa.RecordBatch:
    """Build a record batch of paths relative to ``base_path`` and their sizes (null for folders)."""
    rows = [
        (entry.path[len(base_path) + 1 :], entry.size if entry.is_file else None)
        for entry in entries
    ]
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct({"file_path": pa.string(), "size": pa.int64()}))
    )


def _spread(files: DataFrame, min_partitions: int = 1) -> DataFrame:
    return files.repartition(
        max(min_partitions, files.sparkSession.sparkContext.defaultParallelism)
    )


def _split_at_carriage_returns(scan: DataFrame) -> DataFrame:
    """Split lines on carriage returns. The scan splits only on line feeds so that every byte is counted."""
    value = "make_valid_utf8(value)"
    trimmed = with_columns(
        scan,
        {
            "text": f"IF(endswith(value, '\\r'), left({value}, length({value}) - 1), {value})"
        },
    )
    split_expr = "IF(contains(text, '\\r'), split(text, '\\r'), array(text))"
    metadata_exprs = {
        "line_bytes": "IF(piece = 0, octet_length(value) + 1, 0)",
        "is_utf8": "is_valid_utf8(value)",
    }
    lines = trimmed.selectExpr("*", f"posexplode({split_expr}) AS (piece, line_text)")
    return select(lines, ["file_path", "split_start", "line_text"], metadata_exprs)


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that increases monotonically within each split.

    Its values depend on how the scan is partitioned, which may change as executors are added or removed.
    Compare them only within one job or after they have been materialized.
    """
    return lines.selectExpr("*", "monotonically_increasing_id() AS position")


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Materialize a folder's lines and add a 1-based ``line_no`` per file, without shuffling the text."""
    materialized = with_columns(
        materialize_parsed(with_positions(lines)),
        {"split": f"struct({sql.names(LINE_ORDER[:-1])})"},
    )
    splits = aggregate(
        materialized, ["split"], {"first": "min(position)", "lines": "count(*)"}
    )
    preceding_lines = "sum(lines) OVER (PARTITION BY split.file_path ORDER BY split.split_start) - lines"
    offsets = Lookup.of(
        with_columns(splits, {"shift": f"{preceding_lines} - first + 1"}),
        "split",
        "lines",
    )
    return select(
        offsets.join(materialized, {"shift": "shift"}),
        lines.columns,
        {"line_no": "position + shift"},
    )


def materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize parsed text for reuse in later passes, balancing the file scan across tasks."""
    with default_settings(parsed.sparkSession, TEXT_SPLIT_SETTINGS):
        return storage.materialize(parsed, "parsed")
