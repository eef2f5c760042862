"""Column standardization, its inverse transform, and MLlib vector assembly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from climasift.frames import map_columns, existing_columns, with_columns
from climasift.functions import numeric, sql
from climasift.functions.sql import quote
from climasift.operators.cleaning import drop_incomplete, is_complete
from climasift.operators.statistics import FeatureStats, Stats, feature_stats

OnInvalid = Literal["error", "skip"]
SCALED_SUFFIX = "_scaled"


@dataclass(frozen=True)
class Scale:
    """The mean and standard deviation used to convert a feature to z-scores."""

    mean: float
    std: float


Scales = Mapping[str, Scale | FeatureStats]


def zscore(df: DataFrame, scales: Scales, prefix: str = "") -> DataFrame:
    """Replace each column in ``scales`` with ``(x - mean) / std``, or add new columns if ``prefix`` is set."""
    column_scales = {name: scales[name] for name in existing_columns(df, scales)}
    return with_columns(
        df,
        {
            prefix + name: numeric.standardize(quote(name), s.mean, s.std)
            for name, s in column_scales.items()
        },
    )


def inverse_transform(
    df: DataFrame, scales: Scales, log_columns: Sequence[str] = ()
) -> DataFrame:
    """Invert :func:`zscore`, then invert ``ln(1 + x)`` for the ``log_columns``."""
    unscaled_exprs = {
        name: numeric.unstandardize(quote(name), scales[name].mean, scales[name].std)
        for name in existing_columns(df, scales)
    }
    return map_columns(
        with_columns(df, unscaled_exprs), log_columns, "expm1({})".format
    )


def add_scaled_columns(
    df: DataFrame, columns: Sequence[str], stats: Stats
) -> DataFrame:
    """Add ``<name>_scaled`` columns using the mean and sample standard deviation. Constant columns scale to 0."""

    def build_scaled_expr(name: str) -> str:
        if name not in stats:
            return "double(NULL)"
        return numeric.standardize(
            quote(name), stats[name].mean, stats[name].sample_std or 1.0
        )

    return with_columns(
        df, {name + SCALED_SUFFIX: build_scaled_expr(name) for name in columns}
    )


def filter_valid_rows(
    df: DataFrame, columns: Sequence[str], on_invalid: OnInvalid
) -> DataFrame:
    """Return rows whose ``columns`` are all finite. Other rows fail the job or are dropped, per ``on_invalid``."""
    if on_invalid == "skip":
        return drop_incomplete(df, columns)
    if on_invalid != "error":
        raise ValueError(f"on_invalid must be 'error' or 'skip', not {on_invalid!r}")
    values_json = (
        f"to_json(struct({sql.names(columns)}), map('ignoreNullFields', 'false'))"
    )
    return df.where(
        f"IF({is_complete(columns)}, true, raise_error(concat('Invalid feature values: ', {values_json})))"
    )


def assemble_vector(
    df: DataFrame,
    columns: Sequence[str],
    output_column: str,
    on_invalid: OnInvalid = "error",
) -> DataFrame:
    """Assemble ``columns``, in order, into a new MLlib vector column."""
    return _assemble(filter_valid_rows(df, columns, on_invalid), columns, output_column)


def standard_scale(
    df: DataFrame, columns: Sequence[str], on_invalid: OnInvalid = "error"
) -> DataFrame:
    """Add ``<name>_scaled`` columns and the vector columns ``features_raw`` and ``features`` (scaled)."""
    valid_df = filter_valid_rows(df, columns, on_invalid)
    scaled_df = add_scaled_columns(valid_df, columns, feature_stats(valid_df, columns))
    return _assemble(
        _assemble(scaled_df, columns, "features_raw"),
        [name + SCALED_SUFFIX for name in columns],
        "features",
    )


def _assemble(df: DataFrame, columns: Sequence[str], output_column: str) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=output_column).transform(
        df
    )
