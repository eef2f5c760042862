"""Scalable exact and approximate quantiles.

Spark's exact ``percentile`` collects all distinct values of a group in one task, and a global sort
shuffles every row. The exact functions here instead build a histogram, find the bucket containing
the target rank, and refine that bucket until it contains a single distinct value. Each pass is a
partial aggregation with a bounded number of groups, regardless of data size or skew. Two passes
resolve millions of values, and each additional pass handles 16,384 times as many.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame

from climasift.frames import (
    aggregate,
    aggregate_per_column,
    create_local_dataframe,
    select,
    with_columns,
)
from climasift.functions import sql
from climasift.functions.numeric import present_or_null
from climasift.functions.sql import literal, quote
from climasift.operators.columns import union_by_name
from climasift.operators.lookup import Lookup
from climasift.storage import checkpoint

FINE_BUCKETS = 2**14

# One task merges all sketches of a group, so the input is coalesced to at most this many partitions.
MAX_SKETCHES = 20_000

# Coarse buckets have equal width in log2|x|, starting at the smallest double, and number under 135,000.
# Doubles are evenly spaced within a bucket, so at most four refinement passes separate any two values.
_BUCKETS_PER_EXPONENT = 32
_EXPONENT_OFFSET = 1075


def _coarse_bucket_expr(value: str) -> str:
    biased_exponent = f"(log2(abs({value})) + {_EXPONENT_OFFSET})"
    return f"IF({value} = 0, 0L, floor(signum({value}) * {biased_exponent} * {_BUCKETS_PER_EXPONENT}))"


def _fine_bucket_expr(value: str, low: str, high: str, count: str, buckets: int) -> str:
    """Return SQL for equal-width buckets from ``low`` to ``high``, or one bucket per value if there are few.

    Bucket IDs are integers because Spark groups those much faster. Hashing a single double is collision-free.
    """
    equal_width_bucket = (
        f"floor(try_divide({value} - {low}, {high} - {low}) * {buckets})"
    )
    return f"IF({count} <= {buckets}, xxhash64({value}), {equal_width_bucket})"


def quantile_rank(probability: float, count: int) -> int:
    """Return the 1-based rank ``ceil(probability * count)`` without floating-point error."""
    return max(math.ceil(Fraction(str(probability)) * count), 1)


@dataclass(frozen=True, order=True)
class ValueRange:
    """The range ``[low, high]`` and the number of values inside (``count``), ``below`` and ``above`` it."""

    low: float
    high: float
    count: int
    below: int
    above: int


@dataclass(frozen=True)
class Histogram:
    """A column's histogram: sorted, disjoint buckets with their bounds and cumulative counts."""

    lows: np.ndarray
    highs: np.ndarray
    running: np.ndarray
    nulls: int

    @property
    def count(self) -> int:
        """The number of non-null values."""
        return int(self.running[-1]) if len(self.running) else 0

    def span(self, first_rank: int, last_rank: int) -> ValueRange:
        """Return the smallest range of buckets that covers the given ranks."""
        first, last = np.searchsorted(
            self.running, [first_rank, min(last_rank, self.count)]
        )
        below = int(self.running[first - 1]) if first else 0
        cumulative = int(self.running[last])
        return ValueRange(
            float(self.lows[first]),
            float(self.highs[last]),
            cumulative - below,
            below,
            self.count - cumulative,
        )


def compute_histograms(
    df: DataFrame,
    ranges_by_column: Mapping[str, Sequence[ValueRange]],
    buckets: int = FINE_BUCKETS,
) -> dict[str, Histogram]:
    """Compute histograms in one pass, with fine buckets in a column's ranges or coarse buckets if it has none."""
    values_df = df.selectExpr(
        f"posexplode({sql.array(present_or_null(quote(name)) for name in ranges_by_column)}) AS (slot, value)"
    )
    key_exprs = _bucket_key_exprs(
        [sorted(set(ranges)) for ranges in ranges_by_column.values()], buckets
    )
    agg_exprs = {"low": "min(value)", "high": "max(value)", "count": "count(*)"}
    table = (
        aggregate(with_columns(values_df, key_exprs), ["slot", *key_exprs], agg_exprs)
        .toArrow()
        .sort_by("low")
    )
    slots, lows, highs, counts = (
        table[name].to_numpy() for name in ("slot", *agg_exprs)
    )

    def build_histogram(column_mask: np.ndarray) -> Histogram:
        not_null = column_mask & ~np.isnan(lows)
        is_null = column_mask & np.isnan(lows)
        return Histogram(
            lows[not_null],
            highs[not_null],
            counts[not_null].cumsum(),
            int(counts[is_null].sum()),
        )

    return {
        name: build_histogram(slots == slot)
        for slot, name in enumerate(ranges_by_column)
    }


def _bucket_key_exprs(
    ranges_by_slot: Sequence[Sequence[ValueRange]], buckets: int
) -> dict[str, str]:
    """Build the grouping keys. Nulls, ranges and the gaps around them are segments; only ranges are subdivided.

    Ranges are looked up in arrays by column index (``slot``), so the generated code is the same in every pass.
    """

    def lookup_by_slot(values: Iterable[float | None]) -> str:
        return f"{sql.array(map(literal, values))}[slot]"

    branches = [
        ("value IS NULL", "0L"),
        (
            f"{lookup_by_slot(map(len, ranges_by_slot))} = 0",
            _coarse_bucket_expr("value"),
        ),
    ]
    for ranges in zip_longest(*ranges_by_slot):
        low, high, count = (
            lookup_by_slot(getattr(r, field, None) for r in ranges)
            for field in ("low", "high", "count")
        )
        branches.append((f"value < {low}", "0L"))
        branches.append(
            (f"value <= {high}", _fine_bucket_expr("value", low, high, count, buckets))
        )
    return {
        "segment": sql.case(
            [(condition, str(i)) for i, (condition, _) in enumerate(branches)],
            str(len(branches)),
        ),
        "bucket": sql.case(branches, "0L"),
    }


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    hints: Mapping[str, Sequence[ValueRange]] | None = None,
    buckets: int = FINE_BUCKETS,
) -> dict[str, list[ValueRange]]:
    """Return the value at :func:`quantile_rank` for each column and probability, as a range with equal bounds.

    Non-finite values are ignored, and a column with no finite values gets an empty list. ``hints`` are
    initial search ranges: an accurate hint saves a pass, and an inaccurate one does not affect the result.
    """
    search_ranges = {name: (hints or {}).get(name, ()) for name in columns}
    results = {}
    while search_ranges:
        for name, histogram in compute_histograms(df, search_ranges, buckets).items():
            ranks = [
                quantile_rank(probability, histogram.count)
                for probability in probabilities
                if histogram.count
            ]
            results[name] = [histogram.span(rank, rank) for rank in ranks]
        search_ranges = {
            name: ranges
            for name, ranges in results.items()
            if any(r.low < r.high for r in ranges)
        }
    return results


def quantile_bounds(
    df: DataFrame, columns: Sequence[str], low: float = 0.01, high: float = 0.99
) -> DataFrame:
    """Return two exact quantiles per ``feature``, with counts of values strictly ``below`` and ``above`` them."""
    rows = []
    for name, ranges in exact_quantiles(df, columns, (low, high)).items():
        if ranges:
            lower, upper = ranges
            rows.append(
                (
                    name,
                    lower.below + lower.count + lower.above,
                    lower.low,
                    upper.low,
                    lower.below,
                    upper.above,
                )
            )
        else:
            rows.append((name, 0, None, None, 0, 0))
    schema = "feature string, value_count bigint, q_low double, q_high double, below bigint, above bigint"
    return create_local_dataframe(df.sparkSession, rows, schema)


def sketch(value: str, probabilities: Iterable[float], rank_error: float) -> str:
    """Return a SQL aggregate for an array of quantiles, each within ``rank_error * count`` of its target rank.

    The sketch is configured for half that error to allow for rank rounding.
    """
    probabilities_expr = sql.array(
        literal(float(probability)) for probability in probabilities
    )
    return f"percentile_approx(double({value}), {probabilities_expr}, {math.ceil(2 / rank_error)})"


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    group_by: Sequence[str] = (),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Compute ``value_count`` and the named approximate quantiles per group and ``feature`` in one pass."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        quantiles = sketch(quote(name), probabilities.values(), rank_error)
        return {
            "value_count": f"count({quote(name)})",
            **{q: f"{quantiles}[{i}]" for i, q in enumerate(probabilities)},
        }

    return aggregate_per_column(
        df.coalesce(MAX_SKETCHES), columns, build_agg_exprs, group_by
    )


def percentile_by_group(
    df: DataFrame,
    column: str,
    group_by: str,
    probability: float,
    buckets: int = FINE_BUCKETS,
) -> DataFrame:
    """Compute ``value_count`` and the exact, linearly interpolated ``percentile`` of each group's finite values.

    The number of groups is unbounded, so the search state is kept in a DataFrame. Each pass
    joins it to the values and refines only the unresolved groups.
    """
    values_df = select(
        df, [], {"key": quote(group_by), "value": present_or_null(quote(column))}
    )
    agg_exprs = {"low": "min(value)", "high": "max(value)", "count": "count(value)"}
    coarse_df = aggregate(
        with_columns(values_df, {"bucket": _coarse_bucket_expr("value")}),
        ["key", "bucket"],
        agg_exprs,
    )
    state_exprs = {
        "value_count": "sum(count) OVER (PARTITION BY key)",
        "below": "0L",
        "next_value": "double(NULL)",
    }
    histogram_df = with_columns(coarse_df, state_exprs)

    position = f"({literal(float(probability))} * (value_count - 1))"
    is_last = f"floor({position}) = below + count - 1"
    is_resolved = f"(value_count = 0 OR low = high OR {is_last})"
    interpolated = f"high + ({position} - floor({position})) * IF({is_last}, coalesce(next_value - high, 0), 0)"
    resolved_dfs = []
    while True:
        state_df = checkpoint(_find_bucket_at_index(histogram_df, f"floor({position})"))
        output_exprs = {
            group_by: "key",
            "value_count": "value_count",
            "percentile": interpolated,
        }
        resolved_dfs.append(select(state_df.where(is_resolved), [], output_exprs))
        unresolved = Lookup.of_stored(
            state_df.where(f"NOT {is_resolved}"), "key", "value_count"
        )
        if not unresolved.keys:
            return union_by_name(resolved_dfs)
        joined_df = unresolved.join(
            values_df.where("value IS NOT NULL"),
            {name: name for name in [*agg_exprs, *state_exprs]},
        )
        bucket = _fine_bucket_expr("value", "low", "high", "count", buckets)
        refined_df = with_columns(
            joined_df.where("value BETWEEN low AND high"), {"bucket": bucket}
        )
        histogram_df = aggregate(refined_df, ["key", *state_exprs, "bucket"], agg_exprs)


def _find_bucket_at_index(histogram_df: DataFrame, index: str) -> DataFrame:
    """Return each key's bucket containing the 0-based ``index``, with the count below it and the next value."""
    window = "OVER (PARTITION BY key ORDER BY low)"
    cumulative_df = with_columns(
        histogram_df,
        {
            "below": f"below + sum(count) {window} - count",
            "next_value": f"coalesce(lead(low) {window}, next_value)",
        },
    )
    return cumulative_df.where(
        f"value_count = 0 OR {index} BETWEEN below AND below + count - 1"
    ).drop("bucket")
