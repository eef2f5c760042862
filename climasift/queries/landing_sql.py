"""DuckDB SQL equivalents of the queries in ``queries.landing``."""

from __future__ import annotations

from climasift.presets import FEATURES
from climasift.queries.common_sql import (
    ALL_CODES,
    COLUMNS,
    expand_per_column,
    unpack_vector,
)

SIMPLE_NAME = "replace(lower(name), ' ', '_')"
SNAKE_NAME = "trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_')"
SAFE_NAME = """lower(trim(regexp_replace(regexp_replace(
    replace(replace(name, '%', 'pct'), '/', '_per_'), '[^A-Za-z0-9_]', '_', 'g'), '_+', '_', 'g'), '_'))"""

_WHITESPACE_CHARS = "' ' || chr(9)"
_FEATURE_LIST = str(list(FEATURES))
_LINE_KINDS = ("blank_lines", "header_lines", "wrong_width", "bad_number", "points")


def _parse_number(field: str) -> str:
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({field} AS DOUBLE)"
    return f"if(regexp_full_match({field}, '{decimal_pattern}') AND isfinite({value}), {value}, NULL)"


def _is_missing(field: str) -> str:
    return f"lower(coalesce({field}, '')) IN ('', 'na', 'n/a', 'nan', 'null')"


def _is_invalid_number(field: str) -> str:
    return f"({_parse_number(field)} IS NULL AND NOT {_is_missing(field)})"


def _fields(line: str) -> str:
    """Build SQL that splits a line on unquoted delimiters. After splitting on quotes, odd segments are unquoted."""
    segments = f"list_transform(string_split({line}, '\"'), lambda s, i: if(i % 2 = 1, replace(s, mark, chr(10)), s))"
    return f"[trim(f, {_WHITESPACE_CHARS}) FOR f IN string_split(array_to_string({segments}, ''), chr(10))]"


def csv_files(naming_rule: str = SNAKE_NAME, top_only: bool = False) -> str:
    """Build the CTEs ``files`` (each file's ``header``), ``data`` (each line's ``fields``) and ``parsed`` (features)."""
    field = "fields[list_position(names, '@')]"
    return f"""
    lines AS (
        SELECT *, trim(line_text, {_WHITESPACE_CHARS}) != '' AS has_text FROM csv_lines
        WHERE suffix(file_path, '.csv') AND NOT ({top_only} AND contains(file_path, '/'))),
    tops AS (
        SELECT file_path, min(line_no) FILTER (has_text) AS header_no,
               arg_min(line_text, line_no) FILTER (has_text) AS top,
               greatest(count(*) FILTER (has_text) - 1, 0) AS data_lines
        FROM lines GROUP BY ALL),
    dialects AS (
        SELECT *, coalesce(prefix(top, chr(65279)), false) AS has_bom,
               [len(string_split(top, d)) FOR d IN [',', ';', chr(9), '|']] AS uses,
               if(top IS NULL, NULL, list_position(uses, list_max(uses))) AS choice,
               [',', ';', chr(9), '|'][choice] AS mark
        FROM tops),
    headers AS (SELECT *, if(top IS NULL, [], {_fields("if(has_bom, top[2:], top)")}) AS header FROM dialects),
    files AS MATERIALIZED (SELECT *, [{naming_rule} FOR name IN header] AS names FROM headers),
    data AS MATERIALIZED (
        SELECT *, {_fields("line_text")} AS fields FROM lines JOIN files USING (file_path)
        WHERE has_text AND line_no > header_no),
    parsed AS (
        SELECT file_path, line_no, line_text, mark, {expand_per_column(f"{_parse_number(field)} AS @")},
               len(fields) > len(header) AS is_long, len(fields) < len(header) AS is_short,
               CASE {expand_per_column(f"WHEN {_is_invalid_number(field)} THEN '@'", separator=" ")} END AS junk_feature
        FROM data)"""


def tolerant_load(top_only: bool) -> str:
    """Build the CTEs ``report`` (load status per file) and ``loaded`` (rows from accepted files)."""
    return f"""
    {csv_files(SIMPLE_NAME, top_only)},
    findings AS (
        SELECT file_path, bool_or(is_long) AS any_long, count(junk_feature) > 0 AS any_junk,
               count(*) FILTER ({expand_per_column(f"@ NOT IN ({ALL_CODES})", separator=" AND ")}) AS usable
        FROM parsed GROUP BY ALL),
    report AS (
        SELECT file_path,
               CASE WHEN data_lines = 0 THEN 'empty' WHEN any_long THEN 'long_line' WHEN any_junk THEN 'junk'
                    WHEN NOT list_has_all(names, {_FEATURE_LIST}) THEN 'lacks_feature'
                    WHEN usable = 0 THEN 'no_rows' ELSE 'loaded' END AS status,
               data_lines, if(status = 'loaded', usable, 0) AS kept_lines
        FROM files LEFT JOIN findings USING (file_path)),
    loaded AS (SELECT file_path, {COLUMNS} FROM parsed JOIN report USING (file_path) WHERE status = 'loaded')"""


def text_points(separator: str = ",") -> str:
    """Build the CTEs ``pieces`` (all lines, tokenized) and ``text_points`` (lines that parse as valid points)."""
    return f"""
    pieces AS MATERIALIZED (
        SELECT file_path, line_no, trim(coalesce(line_text, ''), {_WHITESPACE_CHARS}) AS line,
               [{_parse_number(f"trim(p, {_WHITESPACE_CHARS})")} FOR p IN regexp_split_to_array(line, '{separator}')] AS numbers
        FROM point_lines),
    text_points AS (
        SELECT file_path, line_no, {unpack_vector("numbers[@]")} FROM pieces
        WHERE len(numbers) = 8 AND list_count(numbers) = 8)"""


CSV_FILE_DIALECTS = f"""
    WITH {csv_files()}
    SELECT file_path, has_bom, ['comma', 'semicolon', 'tab', 'bar'][choice] AS delimiter,
           len(header)::INT AS header_fields, data_lines
    FROM files"""

CSV_HEADER_NAMES = f"""
    WITH {csv_files()}
    SELECT name AS raw_name, count(DISTINCT file_path) AS files,
           {SIMPLE_NAME} AS simple_name, {SNAKE_NAME} AS snake_name, {SAFE_NAME} AS safe_name
    FROM (SELECT file_path, unnest(header) AS name FROM files) WHERE name != '' GROUP BY name"""

CSV_SCHEMA_CHECK = f"""
    WITH {csv_files(SAFE_NAME)}
    SELECT file_path,
           array_to_string([f FOR f IN {_FEATURE_LIST} IF NOT list_contains(names, f)], ',') AS missing_features,
           array_to_string(list_sort(list_distinct(
               [n FOR n IN names IF n != '' AND NOT list_contains({_FEATURE_LIST}, n)])), ',') AS extra_columns,
           array_to_string(list_sort(list_distinct(
               [n FOR n IN names IF n != '' AND len([m FOR m IN names IF m = n]) > 1])), ',') AS clashing_names,
           missing_features = '' AND clashing_names = '' AS is_valid
    FROM files"""

CSV_INFERRED_TYPES = f"""
    WITH {csv_files()},
    slots AS (SELECT file_path, generate_subscripts(header, 1)::INT AS position, unnest(header) AS raw_name FROM files),
    cells AS (
        SELECT slots.*, line_no, fields[position] AS field
        FROM slots LEFT JOIN data ON data.file_path = slots.file_path AND len(fields) <= len(header))
    SELECT file_path, position, raw_name, count(line_no) FILTER ({_is_missing("field")}) AS gaps,
           count({_parse_number("field")}) AS numbers, count(*) FILTER ({_is_invalid_number("field")}) AS junk,
           CASE WHEN junk > 0 THEN 'string' WHEN numbers = 0 THEN 'unknown'
                WHEN numbers = count(*) FILTER (regexp_full_match(field, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
                ELSE 'double' END AS inferred_type
    FROM cells GROUP BY file_path, position, raw_name"""

CSV_BAD_LINES = f"""
    WITH {csv_files()}
    SELECT file_path, line_no,
           CASE WHEN is_long THEN 'long' WHEN junk_feature IS NOT NULL THEN 'junk'
                WHEN is_short THEN 'short' END AS reason,
           if(reason = 'junk', junk_feature, NULL) AS bad_feature, line_text
    FROM parsed WHERE reason IS NOT NULL"""

PARSED_CSV_LINES = f"WITH {csv_files()} SELECT * EXCLUDE (line_text, mark) FROM parsed"

TOLERANTLY_LOADED_ROWS = f"WITH {tolerant_load(top_only=False)} SELECT * FROM loaded"

PARSED_POINT_LINES = f"WITH {text_points()} SELECT * FROM text_points"

POINT_TEXT_AUDIT = f"""
    WITH {text_points()},
    classed AS (
        SELECT file_path,
               CASE WHEN line = '' THEN 'blank_lines' WHEN regexp_matches(line, '^[A-Za-z]') THEN 'header_lines'
                    WHEN len(numbers) != 8 THEN 'wrong_width' WHEN list_count(numbers) < 8 THEN 'bad_number'
                    ELSE 'points' END AS kind
        FROM pieces)
    SELECT file_path, count(*) AS total_lines,
           {expand_per_column("count(*) FILTER (kind = '@') AS @", _LINE_KINDS)}
    FROM classed GROUP BY file_path"""
