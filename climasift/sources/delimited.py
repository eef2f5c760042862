"""Read CSV files that differ in delimiter, header spelling and column order.

Spark's CSV reader applies one dialect to all files and binds their columns by position. This module
reads each file's header first, then uses it to split that file's data lines and match columns by
name. The query plan does not depend on the number of distinct layouts.

A file's header is its first non-blank line and all later non-blank lines are data lines. A data
line is *long* or *short* if it has more or fewer fields than the header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import (
    aggregate,
    aggregate_row,
    select,
    with_columns,
    with_columns_once,
)
from climasift.functions import naming, sql, text
from climasift.functions.naming import NamingRule
from climasift.functions.numeric import is_present, present_or_null
from climasift.operators.lookup import Lookup
from climasift.sources.lines import (
    TextFolder,
    with_line_numbers,
    materialize_parsed,
    with_positions,
)
from climasift.storage import checkpoint

CSV_SUFFIX = ".csv"
_HAS_TEXT = f"NOT {text.is_blank('line_text')}"
_IS_LOADED = "status = 'loaded'"
_IS_FULLY_READ = "coalesce(read_bytes, 0) >= text_bytes"
_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class ParsedFiles:
    """The materialized result of a single scan of CSV files.

    ``readings`` holds the data lines as described in :meth:`CsvFiles.parse`, excluding the raw text and
    repeated headers. ``files`` extends each header row with ``data_lines``, ``long_lines``,
    ``junk_lines``, ``header_copies``, ``is_utf8`` and ``is_whole`` (true if the file was fully read).
    """

    readings: DataFrame
    files: DataFrame

    @property
    def lines(self) -> DataFrame:
        """All data lines: the readings, plus a row with null features for each repeated header.

        Without line numbers a header is indistinguishable from its duplicates, so all occurrences are
        filtered out and all but one are added back.
        """
        files_with_duplicates = self.files.where("header_copies > 0")
        chunks = with_columns(
            files_with_duplicates,
            {"run": f"explode(sequence(1, header_copies, {_COPIES_PER_CHUNK}))"},
        )
        explode_expr = f"explode(array_repeat(false, int(least(header_copies - run + 1, {_COPIES_PER_CHUNK}))))"
        return self.readings.unionByName(
            select(chunks, ["file_path"], {"is_long": explode_expr}),
            allowMissingColumns=True,
        )


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files whose headers have been read.

    ``headers.table`` has one row per file: ``file_path``, ``has_bom``, ``delimiter`` and ``header`` (the
    trimmed header fields, or null if the file has no non-blank line).
    """

    headers: Lookup
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> CsvFiles:
        """Build from rows of ``file_path``, ``line_no`` and ``line_text``, ignoring files without a .csv suffix."""
        lines = lines.where(f"endswith(file_path, {sql.literal(CSV_SUFFIX)})")
        first_lines = with_columns(
            _summarize_files(lines), {"starts_with_mark": "false", "text_bytes": "0"}
        )
        return cls(
            Lookup.of(_parse_headers(first_lines), "file_path", "data_lines"), lines
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        path: str,
        recursive: bool = True,
        allow_none: bool = False,
        only: Sequence[str] | None = None,
    ) -> CsvFiles:
        """Build from the ``*.csv`` files in a folder, optionally restricted to the paths in ``only``.

        Raises ``FileNotFoundError`` if no files match, unless ``allow_none`` is set.
        """
        folder = TextFolder(
            spark, path, CSV_SUFFIX, recursive, None if only is None else tuple(only)
        )
        bom_bytes = len(text.BYTE_ORDER_MARK.encode())
        first_lines = with_columns(
            folder.first_lines(),
            {"text_bytes": f"size - {bom_bytes} * int(starts_with_mark)"},
        )
        headers = Lookup.of(_parse_headers(first_lines), "file_path", "size")
        if not headers.keys and not allow_none:
            raise FileNotFoundError(f"No CSV file in {path}")
        return cls(headers, folder.lines(headers.table, skip_damage=True))

    def without(self, condition: str) -> CsvFiles:
        """Exclude the files whose header row matches ``condition``."""
        return CsvFiles(self.headers.where(f"({condition}) IS NOT TRUE"), self.lines)

    @cached_property
    def numbered(self) -> CsvFiles:
        """The same files with ``line_no`` per line and ``data_lines`` per file. Materializes the text of a folder."""
        if "line_no" in self.lines.columns:
            return self
        lines = with_line_numbers(self.lines)
        counts = _summarize_files(lines, {"read_bytes": "sum(line_bytes)"}).drop(
            "first_line"
        )
        summary_exprs = {
            "data_lines": "coalesce(data_lines, 0)",
            "is_whole": _IS_FULLY_READ,
        }
        files = with_columns(
            self.headers.table.join(counts, "file_path", "left"), summary_exprs
        )
        headers = Lookup.of(files, "file_path", "data_lines")
        require_fully_read(headers.table)
        return CsvFiles(headers, lines.select("file_path", "line_no", "line_text"))

    def fields(self, file_exprs: dict[str, str] | None = None) -> DataFrame:
        """Return the numbered data lines with their ``fields``, the header's ``width`` and any ``file_exprs``."""
        files = self.numbered
        header_exprs = {
            "delimiter": "delimiter",
            "width": "size(header)",
            "header_at": "header_at",
            **(file_exprs or {}),
        }
        lines = files.headers.join(files.lines.where(_HAS_TEXT), header_exprs).where(
            "line_no > header_at"
        )
        return with_columns_once(
            lines, {"fields": text.split_fields("line_text", "delimiter")}
        )

    def parse(self, features: Sequence[str], rule: NamingRule) -> DataFrame:
        """Parse the features of the numbered data lines as doubles, matching header names normalized by ``rule``.

        For duplicate names, the leftmost column is used. Missing values, invalid values and absent columns become null.
        Also adds ``is_long``, ``is_short`` and ``junk_feature``, the first feature with an invalid value.
        """
        return _parse_fields(
            self.fields(_feature_index_exprs(features, rule)),
            features,
            self.numbered.lines.columns,
        )

    def unnumbered_pass(self, features: Sequence[str], rule: NamingRule) -> DataFrame:
        """Like :meth:`parse`, but keep every line and replace its text with ``has_text`` and ``like_header`` flags."""
        header_exprs = {
            "delimiter": "delimiter",
            "width": "size(header)",
            "first_line": "first_line",
        }
        line_flags = {"has_text": _HAS_TEXT, "like_header": "line_text <=> first_line"}
        lines = self.headers.join(
            self.lines, header_exprs | _feature_index_exprs(features, rule)
        )
        tokenized = with_columns_once(
            lines, {"fields": text.split_fields("line_text", "delimiter"), **line_flags}
        )
        return _parse_fields(
            tokenized, features, [*self.lines.drop("line_text").columns, *line_flags]
        )

    def load(
        self,
        features: Sequence[str],
        rule: NamingRule,
        extra_aggs: dict[str, str] | None = None,
        ordered: bool = False,
    ) -> ParsedFiles:
        """Parse and count all lines in one scan. ``extra_aggs`` adds per-file aggregates over the features.

        An ``ordered`` load of a folder keeps the columns in ``lines.LINE_ORDER``.
        """
        parsed = self.unnumbered_pass(features, rule)
        materialized = materialize_parsed(with_positions(parsed) if ordered else parsed)
        is_file_source = "line_bytes" in materialized.columns
        agg_exprs = {
            "data_lines": "count_if(has_text) - 1",
            "long_lines": "count_if(has_text AND is_long)",
            "junk_lines": "count(junk_feature) - max(int(like_header AND junk_feature IS NOT NULL))",
            "header_copies": "count_if(has_text AND like_header) - 1",
            "read_bytes": "sum(line_bytes)" if is_file_source else "0",
            "is_utf8": "every(is_utf8)" if is_file_source else "true",
            **(extra_aggs or {}),
        }
        file_stats = aggregate(materialized, ["file_path"], agg_exprs)
        headers_with_stats = self.headers.table.drop(*agg_exprs).join(
            file_stats, "file_path", "left"
        )
        summary_exprs = {
            "data_lines": "greatest(data_lines, 0)",
            "is_utf8": "is_utf8 IS NOT FALSE",
            "is_whole": f"({_IS_FULLY_READ}) IS TRUE",
        }
        files = checkpoint(with_columns(headers_with_stats, summary_exprs))
        lines = materialized.where("has_text AND NOT like_header").drop(
            "has_text", "like_header", "line_bytes", "is_utf8"
        )
        return ParsedFiles(lines, files)

    def rows(
        self, features: Sequence[str], rule: NamingRule = naming.SNAKE
    ) -> DataFrame:
        """Return ``file_path`` and the features of each data line, skipping long lines. Raises on unreadable files."""
        parsed = self.load(features, rule)
        require_fully_read(parsed.files)
        return select(parsed.lines.where("NOT is_long"), ["file_path", *features])


def require_fully_read(files: DataFrame) -> None:
    """Raise ``OSError`` if any parsed file could not be fully read."""
    incomplete = aggregate_row(
        files.where("is_whole IS NOT TRUE"),
        {"files": "count(*)", "first": "min(file_path)"},
    )
    if incomplete.files:
        raise OSError(
            f"{incomplete.files} files could not be read whole, among them {incomplete.first}"
        )


def _summarize_files(
    lines: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate numbered lines into each file's non-blank ``first_line``, its line number and ``data_lines``."""
    first_line_expr = "min(struct(line_no AS header_at, line_text AS first_line)) FILTER (WHERE has_text)"
    agg_exprs = {
        "first": first_line_expr,
        "data_lines": "greatest(count_if(has_text) - 1, 0)",
        **(extra_aggs or {}),
    }
    summaries = aggregate(
        with_columns(lines, {"has_text": _HAS_TEXT}), ["file_path"], agg_exprs
    )
    return summaries.select("*", "first.*").drop("first")


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    fields = text.split_fields(text.strip_byte_order_mark("first_line"), "delimiter")
    header_exprs = {
        "has_bom": f"(starts_with_mark OR {text.has_byte_order_mark('first_line')}) IS TRUE",
        "header": f"transform({fields}, field -> {text.trim('field')})",
    }
    return with_columns(
        with_columns(first_lines, {"delimiter": text.detect_delimiter("first_line")}),
        header_exprs,
    )


def _feature_index_exprs(features: Sequence[str], rule: NamingRule) -> dict[str, str]:
    """Build SQL expressions for the zero-based index of each feature in a file's header."""
    names = f"transform(header, name -> {rule.sql('name')})"
    return {
        f"_slot{i}": f"int(array_position({names}, {sql.literal(name)})) - 1"
        for i, name in enumerate(features)
    }


def _parse_fields(
    lines: DataFrame, features: Sequence[str], passthrough_columns: Sequence[str]
) -> DataFrame:
    field_exprs = {name: f"get(fields, _slot{i})" for i, name in enumerate(features)}
    value_exprs = {
        name: present_or_null(f"_value{i}") for i, name in enumerate(features)
    }
    parsed = with_columns_once(
        lines,
        {
            f"_value{i}": text.parse_double(field_exprs[name])
            for i, name in enumerate(features)
        },
    )
    is_invalid = {
        name: f"{value_exprs[name]} IS NULL AND NOT {text.is_missing(field_exprs[name])}"
        for name in features
    }
    validation_exprs = {
        "is_long": "size(fields) > width",
        "is_short": "size(fields) < width",
        "junk_feature": sql.first_label(is_invalid),
    }
    return select(parsed, passthrough_columns, value_exprs | validation_exprs)


def scan_csv_dir(
    spark: SparkSession,
    path: str,
    features: Sequence[str],
    recursive: bool = True,
    rule: NamingRule = naming.SNAKE,
) -> DataFrame:
    """Read a folder of CSV files with mixed layouts into one DataFrame of ``file_path`` and the features."""
    return CsvFiles.from_folder(spark, path, recursive).rows(features, rule)


@dataclass(frozen=True)
class TolerantLoadResult:
    """The ``parsed`` lines of all files, and a ``report`` with each file's load status."""

    parsed: DataFrame
    report: DataFrame

    def loaded_files(self) -> DataFrame:
        """Return the report rows of successfully loaded files."""
        return self.report.where(_IS_LOADED)

    def rows(self) -> DataFrame:
        """Return the parsed lines of successfully loaded files."""
        return Lookup.of_stored(self.loaded_files(), "file_path", "data_lines").join(
            self.parsed, {}
        )


def scan_csv_tolerant(
    files: CsvFiles,
    features: Sequence[str],
    missing_codes: Sequence[float],
    rule: NamingRule = naming.SIMPLE,
) -> TolerantLoadResult:
    """Load or reject each file as a whole, so one bad file cannot fail a run or corrupt its output.

    The report has ``file_path``, ``status``, ``data_lines`` and ``kept_lines``, the number of complete
    lines in a loaded file. The status is the first match among ``unreadable`` (could not be fully
    read as UTF-8), ``empty``, ``long_line``, ``junk``, ``lacks_feature``, ``no_rows`` and ``loaded``.
    The text is parsed only once.
    """
    is_complete = sql.all_of(
        is_present(sql.quote(name), missing_codes) for name in features
    )
    parsed = files.load(features, rule, {"complete": f"count_if({is_complete})"})
    missing_features = f"array_except({sql.array(map(sql.literal, features))}, transform(header, name -> {rule.sql('name')}))"
    status = sql.first_label(
        {
            "unreadable": "NOT (is_whole AND is_utf8)",
            "empty": "data_lines = 0",
            "long_line": "long_lines > 0",
            "junk": "junk_lines > 0",
            "lacks_feature": f"size({missing_features}) > 0",
            "no_rows": "complete = 0",
        },
        "loaded",
    )
    classified = with_columns(parsed.files, {"status": status})
    report = select(
        classified,
        ["file_path", "status", "data_lines"],
        {"kept_lines": f"IF({_IS_LOADED}, complete, 0)"},
    )
    return TolerantLoadResult(select(parsed.readings, ["file_path", *features]), report)
