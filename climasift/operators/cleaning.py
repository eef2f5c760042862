"""Row-level cleaning and deduplication. A step is a no-op if its column is missing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from climasift.frames import (
    aggregate,
    min_row_per_key,
    map_columns,
    existing_columns,
    select,
    with_columns,
    with_columns_once,
)
from climasift.functions import numeric, sql
from climasift.functions.numeric import Bounds
from climasift.functions.sql import quote


def replace_sentinels(
    df: DataFrame, columns: Iterable[str], codes: Sequence[float]
) -> DataFrame:
    """Normalize missing values by replacing NaN, infinities and the sentinel ``codes`` with null."""
    return map_columns(df, columns, lambda value: numeric.present_or_null(value, codes))


def is_complete(columns: Iterable[str], codes: Sequence[float] = ()) -> str:
    """Build a SQL predicate that is true when every column is finite and not one of the sentinel ``codes``."""
    return sql.all_of(numeric.is_present(quote(name), codes) for name in columns)


def drop_incomplete(
    df: DataFrame, columns: Iterable[str], codes: Sequence[float] = ()
) -> DataFrame:
    """Drop rows where any of the columns is null, non-finite or one of the sentinel ``codes``."""
    return df.where(is_complete(existing_columns(df, columns), codes))


def filter_ordered_pair(
    df: DataFrame, low: str, high: str, keep_nulls: bool = False
) -> DataFrame:
    """Keep rows where ``low <= high``. Rows where either value is null are kept only if ``keep_nulls`` is set."""
    if len(existing_columns(df, [low, high])) < 2:
        return df
    is_ordered = f"{quote(low)} <= {quote(high)}"
    return df.where(f"({is_ordered}) IS NOT FALSE" if keep_nulls else is_ordered)


def clip_bounds(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip each column to its bounds, preserving nulls."""
    return with_columns(
        df,
        {
            name: numeric.clamp(quote(name), bounds[name])
            for name in existing_columns(df, bounds)
        },
    )


def log1p_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each column with ``ln(1 + max(x, 0))`` to reduce right skew."""
    return map_columns(df, columns, numeric.log1p_from_zero)


def add_midpoint(df: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """Add the mean of two columns as the column ``name``."""
    if len(existing_columns(df, [first, second])) < 2:
        return df
    return with_columns(df, {name: f"({quote(first)} + {quote(second)}) / 2"})


def exceeds_limit(columns: Iterable[str], threshold: float) -> str:
    """Build a SQL predicate that is true when ``abs(z) > threshold`` for any of the z-score columns."""
    return sql.any_of(
        f"abs({quote(name)}) > {sql.literal(threshold)}" for name in columns
    )


def filter_zscore(df: DataFrame, columns: Iterable[str], threshold: float) -> DataFrame:
    """Drop outlier rows, where ``abs(z) > threshold`` for any of the z-score columns."""
    flagged_df = with_columns_once(
        df, {"_is_outlier": exceeds_limit(existing_columns(df, columns), threshold)}
    )
    return flagged_df.where("_is_outlier IS NOT TRUE").drop("_is_outlier")


def drop_duplicates(
    df: DataFrame, id_columns: Sequence[str] = (), count_column: str = "copies"
) -> DataFrame:
    """Deduplicate on all columns except ``id_columns``, recording each group's row count in ``count_column``.

    Comparison is null-safe. Each group keeps the row that sorts first by ``id_columns``,
    such as a row ID and a source file.
    """
    key_columns = [name for name in df.columns if name not in id_columns]
    if not id_columns:
        return aggregate(df, key_columns, {count_column: "count(*)"})
    return select(
        min_row_per_key(df, key_columns, id_columns, count_column),
        [*df.columns, count_column],
    )
