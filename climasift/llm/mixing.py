"""Mixes corpus sources to target weights with exact word counts, using DataFrame operations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climasift.frames import aggregate, aggregate_row, select, with_columns
from climasift.functions.sql import literal
from climasift.llm.tables import (
    DOCUMENT_KEY,
    SPACE,
    WORD,
    select_with_key,
    join_one_per_key,
    materialize,
    materialize_lookup,
)

_ROWS_PER_RANGE = 100_000


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    The word budget, a fraction ``share`` of the corpus, is allocated to sources by their ``weight`` in ``weights``.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. A source is
    repeated for as many full epochs as its target allows. The remainder is filled with its documents in seeded
    random order up to the target, rounded to a whole word, truncating the last document if necessary.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and the document key for each
    input row. Null text has size zero, and a null source forms its own group. Sources without a positive weight
    are excluded from the mix. Duplicate rows are counted separately, texts are counted in full regardless of
    length, empty input returns no rows, and other columns are ignored.
    """
    size_sql = f"bigint(coalesce(regexp_count(text, {literal(WORD)}), 0))"
    sizes = materialize(
        select_with_key(
            documents,
            {"doc_id": "doc_id", "source": "string(source)", "size": size_sql},
        ),
        "sizes",
    )
    targets = _with_targets(
        aggregate(sizes, ["source"], {"source_size": "sum(size)"}),
        weights,
        share,
        max_epochs,
    )

    # Hash keys are uniformly distributed, so their leading bits split each source into evenly sized ranges.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_bits = math.ceil(
        math.log2(max(sizes.count() / _ROWS_PER_RANGE, 2 * num_partitions))
    )
    hashed = with_columns(sizes, {"draw": f"xxhash64({seed}, doc_key, text_key)"})
    hashed = with_columns(
        hashed,
        {"range": f"struct(source, shiftright(draw, {64 - range_bits}) AS number)"},
    )

    ranges = aggregate(hashed, ["range"], {"words": "sum(size)", "rows": "count(*)"})
    ranges = with_columns(
        ranges,
        {"offset": _exclusive_running_sum("words", "range.source", "range.number")},
    )
    ranges = materialize_lookup(
        ranges.join(targets, F.expr("range.source <=> source")).drop("source"),
        "range",
        "rows",
    )
    with_offsets = ranges.join(
        hashed, {name: name for name in ("offset", "source_size", "target")}
    )

    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    remaining = f"{budget} % {epoch_size} - offset - {_exclusive_running_sum('size', 'range', 'draw, doc_key, text_key')}"
    plan = with_columns(
        with_offsets,
        {
            "taken": f"({budget} DIV {epoch_size}) * size + least(greatest({remaining}, 0), size)"
        },
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *DOCUMENT_KEY
    )


def mix_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a mix plan, returning one row per sampled document and ``epoch``, with its ``n_words``.

    The document that crosses a source's word budget is truncated. Documents without words are dropped.
    Rows with the same id and text are treated as additional epochs of a single document.
    """
    totals = aggregate(
        plan.where("taken > 0"),
        DOCUMENT_KEY,
        {"size": "min(size)", "taken": "sum(taken)"},
    )
    epochs_sql = (
        "transform(sequence(0, int((taken - 1) DIV size)),"
        " epoch -> struct(epoch, least(size, taken - epoch * size) AS n_words, taken < (epoch + 1) * size AS cut))"
    )
    sampled = join_one_per_key(
        documents,
        materialize(select(totals, DOCUMENT_KEY, {"epoch": epochs_sql}), "copies"),
    )
    # Each token is a word with its leading whitespace.
    tokens_sql = f"regexp_extract_all(text, {literal(f'{SPACE}*+{WORD}')}, 0)"
    return with_columns(
        with_columns(sampled, {"epoch": "explode(epoch)"}),
        {
            "text": f"if(epoch.cut, array_join(slice({tokens_sql}, 1, int(epoch.n_words)), ''), text)"
        },
    ).withColumns({"n_words": F.col("epoch.n_words"), "epoch": F.col("epoch.epoch")})


def cyclic_weights(documents: DataFrame, cycle_length: int) -> DataFrame:
    """Assign weights 1 to ``cycle_length`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.selectExpr("string(source) AS source").distinct()
    partitioned = sources.repartitionByRange(F.asc_nulls_last("source"))
    tagged_sources = materialize(
        with_columns(partitioned, {"part": "spark_partition_id()"}), "sources"
    )
    # This has only one row per partition, regardless of the number of sources.
    counts = with_columns(
        aggregate(tagged_sources, ["part"], {"rows": "count(*)"}), {"whole": "part < 0"}
    )
    offsets = materialize_lookup(
        with_columns(
            counts, {"offset": _exclusive_running_sum("rows", "whole", "part")}
        ),
        "part",
        "rows",
    )
    index_sql = f"offset + {_exclusive_running_sum('1', 'part', 'source NULLS LAST')}"
    return select(
        offsets.join(tagged_sources, {"offset": "offset"}),
        ["source"],
        {"weight": f"({index_sql}) % {cycle_length} + 1"},
    )


def _exclusive_running_sum(value: str, partition_by: str, order_by: str) -> str:
    return f"(sum({value}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - {value})"


def _with_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count: its weight times a common scale factor, up to its cap."""
    weights = aggregate(
        weights.selectExpr("source AS weighed", "weight"),
        ["weighed"],
        {"weight": "max(weight)"},
    )
    sources = sources.join(weights, F.expr("source <=> weighed"), "left")
    limits = {
        "weight": "greatest(double(weight), 0D)",
        "cap": f"source_size * {max_epochs}",
    }
    sources = materialize(select(sources, ["source", "source_size"], limits), "sources")

    # The scale never decreases: each iteration redistributes the excess from capped sources.
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = f"weight * {literal(scale)} > cap"
        totals = aggregate_row(
            sources,
            {
                "capped": f"count_if({is_capped})",
                "words": f"sum(source_size) * {literal(float(share))} - sum(if({is_capped}, cap, 0))",
                "weight": f"sum(if({is_capped}, 0D, weight))",
            },
        )
        if totals.capped == prev_capped_count or not totals.weight:
            return select(
                sources,
                ["source", "source_size"],
                {"target": f"least(weight * {literal(scale)}, cap)"},
            )
        scale = max(scale, totals.words / totals.weight)
        prev_capped_count = totals.capped
