"""Scores document quality with a small set of interpretable rules over full-text statistics."""

from __future__ import annotations

import math
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climasift.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from climasift.llm.tables import temp_column_name
from climasift.operators.sampling import sample_n

MAX_TRAINING_ROWS = 50_000

# Count distinct words per segment, so that long texts do not appear repetitive just because of their length.
_SEGMENT_WORDS = 100
_CHAR_CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol")
STATISTICS = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "log_words",
    "word_length",
    "line_length",
    "top_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
    "sentence_line_share",
)


def text_statistics(text: Column) -> Column:
    """Compute the language-independent ``STATISTICS`` as a struct column. Null text is treated as empty."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        char_classes = _build_char_class_table()
        rows = [
            _compute_statistics(text.as_py() or b"", char_classes) for text in texts
        ]
        return pa.StructArray.from_arrays(
            list(np.reshape(rows, (-1, len(STATISTICS))).T), STATISTICS
        )

    return F.arrow_udf(
        compute_batch_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text.cast("binary"))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts ``labels.quality`` (0 or 1) from document text, joined on ``doc_id``.

    At most ``max_rows`` labelled documents are sampled by a hash of their id. Other label values, including
    nulls, are ignored, and a document with conflicting labels is treated as low quality.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sampled_labels = sample_n(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi"),
        max_rows,
        "doc_id",
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features = examples.select(
        "doc_id", "label", text_statistics(F.col("text")).alias("statistics")
    )
    # Limit again in case of duplicate ids. Sorting makes the fit independent of partitioning.
    sample = (
        features.orderBy("doc_id", "statistics")
        .limit(max_rows)
        .select("label", "statistics.*")
        .toArrow()
    )
    return fit_rule_ensemble(
        {name: sample[name].to_numpy() for name in STATISTICS},
        sample["label"].to_numpy(),
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the non-null probability that each row's text is high quality.

    The score depends only on the full, untruncated text, so duplicates get equal scores. Null text is scored
    as empty, and empty input returns no rows.
    """
    # The explode prevents Catalyst from inlining the statistics UDF into every rule condition.
    features = documents.withColumn(
        output_col, F.explode(F.array(text_statistics(F.col("text"))))
    )
    return features.withColumn(output_col, model.probability(F.col(output_col)))


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose quality score is at least ``threshold``, preserving all input columns."""
    score_col = temp_column_name(documents)
    return (
        score_quality(documents, model, score_col)
        .where(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _build_char_class_table() -> np.ndarray:
    """Map each BMP code point to its index in ``_CHAR_CLASSES``. The last entry covers all higher code points."""
    characters = np.arange(2**16, dtype=np.uint32).view("U1")
    is_upper = np.strings.isupper(characters)
    masks = [
        np.strings.isalpha(characters) & ~is_upper,
        is_upper,
        np.strings.isdigit(characters),
    ]
    masks += [np.strings.isspace(characters), np.isin(characters, list(".,;:?'\"()-"))]
    return np.select(masks, range(len(masks)), len(masks))


def _compute_statistics(text: bytes, char_classes: np.ndarray) -> list[float]:
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    class_shares = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=len(_CHAR_CLASSES)
    ) / max(len(code_points), 1)
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *class_shares.tolist(),
        math.log1p(len(words)),
        len(code_points) / n_words,
        len(words) / n_lines,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(len(set(segment)) for segment in batched(words, _SEGMENT_WORDS)) / n_words,
        (len(set(zip(words, words[1:], words[2:], strict=False))) + 2)
        / max(len(words), 2),
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
    ]
