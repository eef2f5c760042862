"""Mean imputation for null values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from climasift.frames import aggregate_per_column, with_columns
from climasift.functions import sql
from climasift.functions.sql import quote
from climasift.operators.statistics import moment_exprs


@dataclass(frozen=True)
class Fill:
    """The null count and imputation mean for a partially null column."""

    column: str
    nulls: int
    mean: float


def fit_means(df: DataFrame, columns: Sequence[str]) -> list[Fill]:
    """Compute fill values in a single pass, skipping columns that have no nulls or are entirely null."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        return {
            "nulls": f"count(*) - count({quote(name)})",
            "mean": moment_exprs(quote(name))["mean"],
        }

    column_stats = (
        aggregate_per_column(df, columns, build_agg_exprs).collect() if columns else []
    )
    return [
        Fill(name, null_count, mean)
        for name, null_count, mean in column_stats
        if null_count and mean is not None
    ]


def apply_fills(
    df: DataFrame, fills: Sequence[Fill], count_column: str | None = None
) -> DataFrame:
    """Replace nulls with the fitted means, optionally counting each row's imputed values in ``count_column``."""
    exprs = {
        fill.column: f"coalesce(double({quote(fill.column)}), {sql.literal(fill.mean)})"
        for fill in fills
    }
    if count_column:
        exprs[count_column] = " + ".join(
            ["0", *(f"int({quote(fill.column)} IS NULL)" for fill in fills)]
        )
    return with_columns(df, exprs)


def impute_mean(
    df: DataFrame, columns: Sequence[str], count_column: str | None = None
) -> DataFrame:
    """Impute nulls with the column mean. Imputed integer columns are cast to double."""
    return apply_fills(df, fit_means(df, columns), count_column)
