"""Reads points from delimited numeric text: one point per line, with positional, unquoted values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from climasift import storage
from climasift.frames import aggregate, select, with_columns, with_columns_once
from climasift.functions import sql, text
from climasift.functions.numeric import is_finite
from climasift.sources.lines import TextFolder, with_positions


def scan_points(
    spark: SparkSession, path: str, features: Sequence[str], separator: str = ","
) -> DataFrame:
    """Reads points from a file or from all files under a folder, including the ``lines.LINE_ORDER`` columns."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No file or folder at {path}")
    folder = TextFolder(spark, path)
    lines = folder.lines(folder.files()).drop("line_bytes", "is_utf8")
    return parse_points(with_positions(lines), features, separator)


def parse_points(
    lines: DataFrame, features: Sequence[str], separator: str = ","
) -> DataFrame:
    """Replaces ``line_text`` with the parsed feature columns. Supports streaming DataFrames.

    A line is valid if, after trimming, the ``separator`` regex splits it into exactly one finite
    number per feature. Headers, comments and malformed lines are dropped.
    """
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    candidates = _split_fields(lines, separator).where(
        f"size(pieces) = {len(features)}"
    )
    return select(
        _parse_feature_values(candidates, features).where(_all_finite(features)),
        [*passthrough_columns, *features],
    )


def audit_point_lines(
    lines: DataFrame, features: Sequence[str], separator: str = ","
) -> DataFrame:
    """Counts the valid points and the skipped lines, by skip reason, for each ``file_path``."""
    skip_conditions = {
        "blank_lines": text.is_blank("line_text"),
        "header_lines": "line_text RLIKE " + sql.literal(r"^[ \t]*+[A-Za-z]"),
        "wrong_width": f"size(pieces) != {len(features)}",
        "bad_number": f"{_all_finite(features)} IS NOT TRUE",
    }
    parsed = _parse_feature_values(_split_fields(lines, separator), features)
    classified = with_columns(
        parsed, {"kind": sql.first_label(skip_conditions, "points")}
    )
    count_exprs = {
        kind: f"count_if(kind = '{kind}')" for kind in [*skip_conditions, "points"]
    }
    return aggregate(
        classified, ["file_path"], {"total_lines": "count(*)", **count_exprs}
    )


def _split_fields(lines: DataFrame, separator: str) -> DataFrame:
    return with_columns_once(
        lines,
        {"pieces": f"split({text.trim('line_text')}, {sql.literal(separator)}, -1)"},
    )


def _parse_feature_values(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    return with_columns_once(
        lines,
        {
            name: text.parse_double(f"get(pieces, {i})")
            for i, name in enumerate(features)
        },
    )


def _all_finite(features: Sequence[str]) -> str:
    return sql.all_of(is_finite(sql.quote(name)) for name in features)
