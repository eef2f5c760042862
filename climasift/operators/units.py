"""Detect whether each source reports percentages or fractions.

A source uses percentages if its 99th percentile exceeds 1.5. Unlike the maximum, the percentile is
robust to a few outliers in a source that uses fractions. Replace missing-value sentinels first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from climasift.frames import aggregate, select, with_columns
from climasift.functions import numeric, sql
from climasift.functions.sql import literal, quote
from climasift.operators import quantiles
from climasift.operators.lookup import Lookup

PERCENTILE = 0.99
THRESHOLD = 1.5


def detect_percent(df: DataFrame, column: str, by: str) -> DataFrame:
    """Return each source's ``row_count`` and ``is_percent`` flag, based on the exact interpolated percentile.

    No sort is needed. Counting the values at or below the threshold shows on which side the two
    values adjacent to the percentile fall. If they straddle the threshold, they are the largest
    value at or below it and the smallest value above it.
    """
    value = quote(column)
    threshold = literal(THRESHOLD)
    agg_exprs = {
        "row_count": "count(*)",
        "_values": f"count({value})",
        "_small_values": f"count_if({value} <= {threshold})",
        "_largest_small": f"max({value}) FILTER (WHERE {value} <= {threshold})",
        "_smallest_large": f"min({value}) FILTER (WHERE {value} > {threshold})",
    }
    rank_offset = f"({literal(PERCENTILE)} * (_values - 1) - (_small_values - 1))"
    is_percent = sql.case(
        [
            ("_values = 0", "false"),
            (f"{rank_offset} <= 0", "false"),
            (f"{rank_offset} >= 1", "true"),
        ],
        f"_largest_small + {rank_offset} * (_smallest_large - _largest_small) > {threshold}",
    )
    return select(
        aggregate(df, [by], agg_exprs), [by, "row_count"], {"is_percent": is_percent}
    )


def rescale_percent(df: DataFrame, column: str, by: str) -> DataFrame:
    """Clamp the column to [0, 100] and divide it by 100 for sources that use percentages."""
    return apply_percent_flags(
        df, column, Lookup.of(detect_percent(df, column, by), by, "row_count")
    )


def apply_percent_flags(df: DataFrame, column: str, percent_flags: Lookup) -> DataFrame:
    """Rescale as in :func:`rescale_percent` using precomputed flags. Rows from unmatched sources are dropped."""
    fraction = f"IF(_is_percent, {numeric.clamp(quote(column), (0.0, 100.0))} / 100, {quote(column)})"
    return with_columns(
        percent_flags.join(df, {"_is_percent": "is_percent"}), {column: fraction}
    ).drop("_is_percent")


def unit_report(df: DataFrame, column: str, by: str) -> DataFrame:
    """Return each source's ``value_count``, exact ``p99``, ``is_percent`` and ``values_above`` the threshold.

    A ``values_above`` count far from both 0 and ``value_count`` indicates a source with mixed units.
    """
    counts_df = aggregate(
        df, [by], {"values_above": f"count_if({quote(column)} > {literal(THRESHOLD)})"}
    )
    joined_df = quantiles.percentile_by_group(df, column, by, PERCENTILE).join(
        counts_df, by
    )
    return select(
        joined_df,
        [by, "value_count"],
        {**_percent_flag_exprs("percentile"), "values_above": "values_above"},
    )


def approx_unit_report(
    df: DataFrame, column: str, by: str, rank_error: float = 1e-4
) -> DataFrame:
    """Compute each source's ``value_count``, approximate ``p99`` and resulting ``is_percent`` in a single pass."""
    quantiles_df = quantiles.approx_quantiles(
        df, [column], {"percentile": PERCENTILE}, [by], rank_error
    )
    return select(quantiles_df, [by, "value_count"], _percent_flag_exprs("percentile"))


def _percent_flag_exprs(percentile: str) -> dict[str, str]:
    return {
        "p99": percentile,
        "is_percent": f"({percentile} > {literal(THRESHOLD)}) IS TRUE",
    }
