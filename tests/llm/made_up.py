"""Synthetic texts and DataFrames for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import create_local_dataframe, with_columns

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vö wi xo zu".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc_key text_key removed_spans n_words score place document fingerprint size taken epoch content bucket "
    "host path vector label _key"
).split() + ["a.b", "_facts"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of random words. Texts with different seeds share no long passage."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS`` with a placeholder value."""
    return with_columns(df, dict.fromkeys(CONFLICTING_COLUMNS, "'extra'"))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, blank, non-Latin, repetitive and very long texts, and duplicate rows and IDs."""
    return [
        (-7, None),
        (-6, ""),
        (-5, " \t\r\n\x0b\x0c"),
        (-4, "one"),
        (-3, "Two WORDS"),
        (-2, "雪 が\u00a0降る 😀 \x00 É " * 40),
        (-1, "a" * 3000),
        (2**62, "la " * 2000),
        (2**62 + 1, "la " * 30),
        (900, generate_text(900, 30_000)),
        (901, generate_text(901, 60)),
        (901, generate_text(901, 60)),
        (902, generate_text(902, 60)),
        (902, generate_text(903, 60)),
        (None, generate_text(901, 60) + " " + generate_text(904, 60)),
        (None, None),
    ]
