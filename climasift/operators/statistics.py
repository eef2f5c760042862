"""Column profiling and summary statistics, each computed in one pass regardless of the number of columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import (
    aggregate_per_column,
    create_local_dataframe,
    select,
    with_columns,
)
from climasift.functions import numeric, sql
from climasift.functions.numeric import Bounds
from climasift.functions.sql import quote
from climasift.operators.columns import numeric_columns


@dataclass(frozen=True)
class FeatureStats:
    """Summary statistics of a column's non-null values. ``std`` is the population standard deviation."""

    count: int
    mean: float
    std: float
    min: float
    max: float

    @property
    def sample_std(self) -> float:
        """The sample standard deviation (with Bessel's correction), or 0 for a single value."""
        return (
            self.std * math.sqrt(self.count / (self.count - 1))
            if self.count > 1
            else 0.0
        )

    def merge(self, other: FeatureStats) -> FeatureStats:
        """Combine the statistics of two sets of values (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        variance = (
            (1 - weight) * self.std**2
            + weight * other.std**2
            + weight * (1 - weight) * delta**2
        )
        low = min(self.min, other.min)
        high = max(self.max, other.max)
        return FeatureStats(
            count, self.mean + weight * delta, math.sqrt(variance), low, high
        )


Stats = dict[str, FeatureStats]


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows`` and ``total_columns``."""
    return df.selectExpr(
        "count(*) AS total_rows", f"{len(df.columns)} AS total_columns"
    )


def null_profile(
    df: DataFrame, columns: Sequence[str], sentinels: Sequence[float] = ()
) -> DataFrame:
    """Return each column's missing value count, along with the total row and column counts.

    Nulls always count as missing. In numeric columns, so do NaN, infinities and sentinel values.
    """
    numeric_names = set(numeric_columns(df))

    def build_agg_exprs(name: str) -> dict[str, str]:
        has_value = (
            numeric.is_present(quote(name), sentinels)
            if name in numeric_names
            else f"{quote(name)} IS NOT NULL"
        )
        return {
            "missing_count": f"count(*) - count_if({has_value})",
            "total_rows": "count(*)",
            "total_columns": str(len(columns)),
        }

    return aggregate_per_column(df, columns, build_agg_exprs, label="column_name")


def profile_value_ranges(
    df: DataFrame,
    columns: Sequence[str],
    sentinels: Sequence[int],
    bounds: Mapping[str, Bounds],
) -> DataFrame:
    """Count the values in each column that are non-finite, match each sentinel, or are below, above or in range."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        value = quote(name)
        low, high = bounds.get(name, (None, None))
        has_value = numeric.is_present(value, sentinels)
        conditions = {
            "not_finite": f"({numeric.is_finite(value)}) IS NOT TRUE",
            **{
                f"code_{abs(sentinel)}": f"{value} = {sql.literal(sentinel)}"
                for sentinel in sentinels
            },
            "below_range": f"{has_value} AND {numeric.is_below(value, low)}",
            "above_range": f"{has_value} AND {numeric.is_above(value, high)}",
            "in_range": f"{has_value} AND NOT {numeric.is_outside(value, (low, high))}",
        }
        return {
            label: f"count_if({condition})" for label, condition in conditions.items()
        }

    return aggregate_per_column(df, columns, build_agg_exprs)


def moment_exprs(value: str) -> dict[str, str]:
    """Build the SQL aggregate expressions for :class:`FeatureStats`.

    A constant column gets its exact value as the mean and a standard deviation of exactly 0. Otherwise
    floating-point error would leave a tiny deviation, and dividing by it would amplify noise in z-scores.
    """
    is_constant = f"min({value}) = max({value})"
    return {
        "count": f"count({value})",
        "mean": f"IF({is_constant}, double(min({value})), avg(double({value})))",
        "std": f"IF({is_constant}, 0D, stddev_pop({value}))",
        "min": f"double(min({value}))",
        "max": f"double(max({value}))",
    }


def summarize(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``count``, ``mean``, population ``std``, ``min`` and ``max`` per group and ``feature``."""
    return aggregate_per_column(df, columns, lambda name: moment_exprs(quote(name)), by)


def feature_stats(df: DataFrame, columns: Sequence[str]) -> Stats:
    """Compute statistics for each column, preserving order. Columns with no non-null values are omitted."""
    rows = summarize(df, columns).collect() if columns else []
    return {feature: FeatureStats(*values) for feature, *values in rows if values[0]}


def merge_stats(left: Stats, right: Stats) -> Stats:
    """Combine the per-column statistics of two tables."""
    return left | {
        name: left[name].merge(stats) if name in left else stats
        for name, stats in right.items()
    }


def replace_zero_std(stats: Stats) -> Stats:
    """Replace zero standard deviations with 1 so that constant columns scale to 0."""
    return {
        name: replace(column_stats, std=column_stats.std or 1.0)
        for name, column_stats in stats.items()
    }


def with_std_floor(stats: Stats, floor: float) -> Stats:
    """Clamp every standard deviation to a minimum of ``floor``."""
    return {
        name: replace(column_stats, std=max(column_stats.std, floor))
        for name, column_stats in stats.items()
    }


def stats_to_df(spark: SparkSession, stats: Stats) -> DataFrame:
    """Convert fitted statistics to a DataFrame with the output schema of :func:`summarize`."""
    schema = (
        "feature string, count bigint, mean double, std double, min double, max double"
    )
    return create_local_dataframe(
        spark,
        [(name, *astuple(column_stats)) for name, column_stats in stats.items()],
        schema,
    )


def cumulative_stats(summaries_df: DataFrame, period: str) -> DataFrame:
    """Compute cumulative statistics from :func:`summarize` output grouped by ``period``.

    This is :meth:`FeatureStats.merge` as a running sum: each period adds its within-period sum of
    squares and a term for its offset from the previous cumulative mean. Each window partition
    contains only one row per period.
    """
    window = f"OVER (PARTITION BY feature ORDER BY {quote(period)} ROWS BETWEEN UNBOUNDED PRECEDING AND {{}})"
    prior_window = window.format("1 PRECEDING")
    running_window = window.format("CURRENT ROW")
    prior_stats_df = with_columns(
        summaries_df,
        {
            "count_before": f"sum(count) {prior_window}",
            "mean_before": f"sum(count * mean) {prior_window} / sum(count) {prior_window}",
        },
    )
    between_squares = (
        "pow(mean - mean_before, 2) * count * (count_before / (count + count_before))"
    )
    squares_df = with_columns(
        prior_stats_df,
        {"squares": f"count * std * std + coalesce({between_squares}, 0)"},
    )
    running_exprs = {
        "count": f"sum(count) {running_window}",
        "mean": f"sum(count * mean) {running_window} / sum(count) {running_window}",
        "std": f"sqrt(sum(squares) {running_window} / sum(count) {running_window})",
        "min": f"min(min) {running_window}",
        "max": f"max(max) {running_window}",
    }
    return select(squares_df, [period, "feature"], running_exprs)
