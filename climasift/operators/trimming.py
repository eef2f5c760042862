"""Sequential quantile trimming: each column's bounds are computed on the rows remaining after earlier steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import aggregate_row, create_local_dataframe, with_columns
from climasift.functions import numeric, sql
from climasift.functions.sql import quote
from climasift.operators import quantiles


@dataclass(frozen=True)
class TrimStep:
    """Bounds and row counts for one trim step. An empty or all-null column has no bounds and removes no rows."""

    column: str
    low: float | None
    high: float | None
    rows_before: int
    rows_removed: int

    @property
    def removes(self) -> str:
        """The SQL predicate matching rows to remove. Nulls and values equal to a bound are retained."""
        return numeric.is_outside(quote(self.column), (self.low, self.high))


def fit_trims(
    df: DataFrame,
    columns: Sequence[str],
    trim_range: tuple[float, float] = (0.01, 0.99),
    rank_error: float | None = None,
) -> list[TrimStep]:
    """Compute the trim bounds for each column in order. Values must be finite or null.

    Bounds are exact by default. Setting ``rank_error`` uses approximate quantiles, which need only
    one pass per column regardless of data size. Removed row counts are always exact.
    """
    if not columns:
        return []
    if rank_error:
        return _fit_approx_trims(df, columns, trim_range, rank_error)
    return _fit_exact_trims(df, columns, trim_range)


def _fit_exact_trims(
    df: DataFrame, columns: Sequence[str], trim_range: tuple[float, float]
) -> list[TrimStep]:
    histograms = quantiles.compute_histograms(df, dict.fromkeys(columns, ()))
    total_rows = histograms[columns[0]].count + histograms[columns[0]].nulls
    trims: list[TrimStep] = []
    rows_removed = 0
    for name in columns:
        # Removing n rows shifts a value's rank by at most n, which narrows the quantile search range.
        min_remaining = histograms[name].count - rows_removed
        ranks = [
            quantiles.quantile_rank(probability, min_remaining)
            for probability in trim_range
            if min_remaining > 0
        ]
        hints = {
            name: [histograms[name].span(rank, rank + rows_removed) for rank in ranks]
        }
        match quantiles.exact_quantiles(
            apply_trims(df, trims), [name], trim_range, hints
        )[name]:
            case [lower, upper]:
                trims.append(
                    TrimStep(
                        name,
                        lower.low,
                        upper.low,
                        total_rows - rows_removed,
                        lower.below + upper.above,
                    )
                )
            case _:
                trims.append(TrimStep(name, None, None, total_rows - rows_removed, 0))
        rows_removed += trims[-1].rows_removed
    return trims


def _fit_approx_trims(
    df: DataFrame,
    columns: Sequence[str],
    trim_range: tuple[float, float],
    rank_error: float,
) -> list[TrimStep]:
    counts, bounds = [], []
    for name in columns:
        agg_exprs = {
            "rows": "count(*)",
            "ends": quantiles.sketch(quote(name), trim_range, rank_error),
        }
        row_count, column_bounds = aggregate_row(
            df.coalesce(quantiles.MAX_SKETCHES), agg_exprs
        )
        counts.append(row_count)
        bounds.append(tuple(column_bounds or (None, None)))
        df = df.where(f"NOT {numeric.is_outside(quote(name), bounds[-1])}")
    counts.append(df.count())
    return [
        TrimStep(name, *bounds[i], counts[i], counts[i] - counts[i + 1])
        for i, name in enumerate(columns)
    ]


def apply_trims(df: DataFrame, trims: Sequence[TrimStep]) -> DataFrame:
    """Filter out rows that fall outside the bounds of any trim step."""
    return (
        df.where(f"NOT {sql.any_of(trim.removes for trim in trims)}") if trims else df
    )


def mark_trimmed(
    df: DataFrame, trims: Sequence[TrimStep], output_column: str = "removed_by"
) -> DataFrame:
    """Label each row with the first column whose trim would remove it, or null if none. No rows are dropped."""
    return with_columns(
        df,
        {output_column: sql.first_label({trim.column: trim.removes for trim in trims})},
    )


def outlier_report(spark: SparkSession, trims: Sequence[TrimStep]) -> DataFrame:
    """Return one row per trim step, in order, with its input row count, bounds and removed row count."""
    rows = [
        (t.column, step, t.rows_before, t.low, t.high, t.rows_removed)
        for step, t in enumerate(trims, start=1)
    ]
    schema = "feature string, step_no int, rows_before bigint, q_low double, q_high double, rows_removed bigint"
    return create_local_dataframe(spark, rows, schema)
