"""Diagnostic reports for troubleshooting load failures in a CSV landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from climasift.frames import aggregate, select, with_columns, with_columns_once
from climasift.functions import naming, sql, text
from climasift.functions.numeric import is_finite
from climasift.sources.delimited import CsvFiles


def detect_file_dialects(files: CsvFiles) -> DataFrame:
    """Report each file's BOM flag, delimiter name, header field count and data line count."""
    delimiter_name = sql.first_label(
        {
            name: f"delimiter = {sql.literal(sep)}"
            for name, sep in text.DELIMITERS.items()
        }
    )
    report_exprs = {
        "delimiter": delimiter_name,
        "header_fields": "coalesce(array_size(header), 0)",
        "data_lines": "data_lines",
    }
    return select(files.numbered.headers.table, ["file_path", "has_bom"], report_exprs)


def header_names(files: CsvFiles) -> DataFrame:
    """List each raw column name with its file count and its normalized form under each naming rule."""
    raw_names = files.headers.table.selectExpr(
        "explode(array_distinct(header)) AS raw_name"
    ).where("raw_name != ''")
    rules = {
        "simple_name": naming.SIMPLE,
        "snake_name": naming.SNAKE,
        "safe_name": naming.SAFE,
    }
    name_counts = aggregate(raw_names, ["raw_name"], {"files": "count(*)"})
    return with_columns(
        name_counts, {column: rule.sql("raw_name") for column, rule in rules.items()}
    )


def schema_check(files: CsvFiles, features: Sequence[str]) -> DataFrame:
    """Check each file's sanitized header for missing features, extra columns and duplicate names."""
    sanitized = f"array_remove(transform(coalesce(header, array()), name -> {naming.SAFE.sql('name')}), '')"
    required = sql.array(map(sql.literal, features))
    checks = {
        "missing_features": f"array_except({required}, names)",
        "extra_columns": f"array_except(names, {required})",
        "clashing_names": "array_distinct(filter(names, (name, i) -> name = get(names, i + 1)))",
    }
    headers = select(
        files.headers.table, ["file_path"], {"names": f"sort_array({sanitized})"}
    )
    report = select(
        headers,
        ["file_path"],
        {column: f"array_join({expr}, ',')" for column, expr in checks.items()},
    )
    return with_columns(
        report, {"is_valid": "missing_features = '' AND clashing_names = ''"}
    )


def inferred_types(files: CsvFiles) -> DataFrame:
    """Count missing, numeric and invalid values per file and column position, and infer each column's type.

    Long lines are excluded. Fields absent from a short line count as missing.
    """
    cells = (
        files.fields()
        .where("size(fields) <= width")
        .selectExpr(
            "file_path",
            "posexplode(concat(fields, array_repeat('', width - size(fields)))) AS (slot, field)",
        )
    )
    category_expr = sql.first_label(
        {
            "whole": text.is_integer("field"),
            "decimal": is_finite(text.parse_double("field")),
            "gap": text.is_missing("field"),
        },
        "junk",
    )
    categories = ("whole", "decimal", "gap", "junk")
    counts = aggregate(
        with_columns(cells, {"kind": category_expr}),
        ["file_path", "slot"],
        {f"{name}_fields": f"count_if(kind = '{name}')" for name in categories},
    )
    positions = files.headers.table.selectExpr(
        "file_path", "posexplode(header) AS (slot, raw_name)"
    )
    inferred_type = sql.first_label(
        {
            "string": "junk_fields > 0",
            "double": "decimal_fields > 0",
            "bigint": "whole_fields > 0",
        },
        "unknown",
    )
    report_exprs = {
        "position": "slot + 1",
        "raw_name": "raw_name",
        "gaps": "coalesce(gap_fields, 0)",
        "numbers": "coalesce(whole_fields + decimal_fields, 0)",
        "junk": "coalesce(junk_fields, 0)",
        "inferred_type": inferred_type,
    }
    return select(
        positions.join(counts, ["file_path", "slot"], "left"),
        ["file_path"],
        report_exprs,
    )


def bad_lines(files: CsvFiles, features: Sequence[str]) -> DataFrame:
    """Return malformed data lines with a reason: ``long``, ``junk`` (invalid feature value) or ``short``."""
    reason = sql.first_label(
        {"long": "is_long", "junk": "junk_feature IS NOT NULL", "short": "is_short"}
    )
    location_columns = [
        name for name in files.numbered.lines.columns if name != "line_text"
    ]
    malformed = with_columns_once(
        files.parse(features, naming.SNAKE), {"reason": reason}
    ).where("reason IS NOT NULL")
    return select(
        malformed,
        [*location_columns, "reason"],
        {"bad_feature": "IF(is_long, NULL, junk_feature)", "line_text": "line_text"},
    )
