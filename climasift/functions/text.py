"""Expression builders for parsing delimited text. Each takes and returns SQL expression strings.

A field is *numeric* (a finite ASCII decimal), *missing* (absent, empty or a null marker)
or *invalid*. The patterns never backtrack, so matching time is linear in the line length.
"""

from __future__ import annotations

from climasift.functions.sql import case, literal

# Supported delimiters by name, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "bar": "|"}
BYTE_ORDER_MARK = "\ufeff"

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER = r"[+-]?\d{1,18}"
_MISSING_VALUE = r"(?i:NaN|NA|N/A|null)?"


def _matches_with_padding(text: str, pattern: str) -> str:
    anchored_pattern = r"^[ \t]*+" + pattern + r"[ \t]*+\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def trim(text: str) -> str:
    """Strip leading and trailing spaces and tabs."""
    return f"btrim({text}, ' \\t')"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces and tabs."""
    return f"({text} IS NULL OR {_matches_with_padding(text, '')})"


def is_missing(field: str) -> str:
    """Check whether the field is absent, blank or one of NA, N/A, NaN and null (case-insensitive)."""
    return f"({field} IS NULL OR {_matches_with_padding(field, _MISSING_VALUE)})"


def is_integer(field: str) -> str:
    """Check whether the field is an integer of at most 18 digits, which always fits in 64 bits."""
    return _matches_with_padding(field, _INTEGER)


def parse_double(field: str) -> str:
    """Parse a decimal field as a double, returning null for other input and infinity on overflow.

    A plain cast would also accept ``1f``, ``0x1p3`` and ``Infinity``. Check for finiteness in a
    later step, as doing so in the same expression would parse the text twice.
    """
    return f"IF({_matches_with_padding(field, _NUMBER)}, double({field}) + 0D, NULL)"


def has_byte_order_mark(line: str) -> str:
    """Check whether the line starts with a BOM (U+FEFF)."""
    return f"startswith({line}, {literal(BYTE_ORDER_MARK)})"


def strip_byte_order_mark(line: str) -> str:
    """Remove one leading BOM (U+FEFF), if present."""
    return f"IF({has_byte_order_mark(line)}, substring({line}, 2), {line})"


def detect_delimiter(header: str) -> str:
    """Return the most frequent delimiter in the header, or null if the header is null."""
    stripped_lengths = {
        sep: f"octet_length(replace({header}, {literal(sep)}))"
        for sep in DELIMITERS.values()
    }
    min_length = f"least({', '.join(stripped_lengths.values())})"
    return case(
        (f"{length} = {min_length}", literal(sep))
        for sep, length in stripped_lengths.items()
    )


def split_fields(line: str, delimiter: str) -> str:
    """Split a line into unquoted, untrimmed fields. ``delimiter`` may vary by row.

    Delimiters inside double quotes are ignored, and an unclosed quote extends to the end of the
    line. Lines without quotes use a plain split. Otherwise, unquoted delimiters are first replaced
    with newlines, which cannot occur within a line.
    """
    escaped_delimiter = f"concat('\\\\', {delimiter})"
    prefix = literal(r'\G((?:[^"')
    suffix = literal(r']++|"[^"]*+")*+)')
    field_pattern = (
        f"concat({prefix}, {escaped_delimiter}, {suffix}, {escaped_delimiter})"
    )
    unquoted = f"replace(regexp_replace({line}, {field_pattern}, '$1\\n'), '\"')"
    return f"IF(contains({line}, '\"'), split({unquoted}, '\\n', -1), split({line}, {escaped_delimiter}, -1))"
