"""Operators for renaming, selecting and casting columns, and for unioning DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from climasift.frames import map_columns, existing_columns, select
from climasift.functions import naming
from climasift.functions.naming import NamingRule


def normalize_names(df: DataFrame, rule: NamingRule) -> DataFrame:
    """Rename every column using ``rule``, raising ``ValueError`` on name collisions."""
    names = [rule(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"Several of the columns {df.columns} would be named {collisions}"
        )
    return df if names == df.columns else df.toDF(*names)


def sanitize_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns so they need no quoting, and return the DataFrame with the old-to-new name mapping."""
    renamed_df = normalize_names(df, naming.SAFE)
    return renamed_df, dict(zip(df.columns, renamed_df.columns, strict=True))


def select_features(
    df: DataFrame, features: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_columns`` and the available features, in order. Returns no rows if no feature exists."""
    available_features = existing_columns(df, features)
    projected_df = select(df, [*passthrough_columns, *available_features])
    return projected_df if available_features else projected_df.where("false")


def require_features(
    df: DataFrame, features: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_columns`` and all features, or raise an error listing the missing and available columns."""
    missing = [name for name in features if name not in df.columns]
    if missing:
        available = [name for name in df.columns if name not in passthrough_columns]
        raise ValueError(
            f"Missing features {missing}; available columns are {available}"
        )
    return select(df, [*passthrough_columns, *features])


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of all numeric columns not in ``exclude``."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def cast_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to double. Non-numeric strings become null."""
    types = dict(df.dtypes)
    return map_columns(
        df,
        [name for name in columns if types.get(name) != "double"],
        "try_cast({} AS double)".format,
    )


def cast_float32(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Downcast the columns to 32-bit floats. Apply this last, since all arithmetic uses doubles."""
    return map_columns(df, columns, "float({})".format)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
