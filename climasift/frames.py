"""DataFrame helpers shared across the library."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from climasift.functions import sql


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {sql.quote(name)}" for name, expression in expressions.items()
    ]


def _to_columns(expressions: Iterable[str]) -> list[Column]:
    return [F.expr(expression) for expression in expressions]


def select(
    df: DataFrame, columns: Iterable[str], expressions: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns``, followed by the derived columns defined in ``expressions``."""
    return df.selectExpr(
        *map(sql.quote, columns), *_alias_expressions(expressions or {})
    )


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in a single projection."""
    if not expressions:
        return df
    return df.selectExpr(
        *_alias_expressions(
            {name: sql.quote(name) for name in df.columns} | dict(expressions)
        )
    )


def with_columns_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Append expensive columns so that they are evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projection's expressions into every filter pushed
    through it. A generator prevents this, because filters on its output are not pushed below it.
    """
    return df.selectExpr("*", f"inline(array({sql.struct(expressions)}))")


def map_columns(
    df: DataFrame, columns: Iterable[str], build_expr: Callable[[str], str]
) -> DataFrame:
    """Replace each column with ``build_expr(quoted_name)``, skipping columns missing from ``df``."""
    return with_columns(
        df,
        {name: build_expr(sql.quote(name)) for name in existing_columns(df, columns)},
    )


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def aggregate(
    df: DataFrame, group_cols: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_cols`` and compute the named aggregate expressions."""
    return df.groupBy(*_to_columns(map(sql.quote, group_cols))).agg(
        *_to_columns(_alias_expressions(agg_exprs))
    )


def aggregate_row(df: DataFrame, agg_exprs: Mapping[str, str]) -> Row:
    """Run a global aggregation over ``df`` and collect the single result row."""
    return df.selectExpr(*_alias_expressions(agg_exprs)).collect()[0]


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
    group_cols: Sequence[str] = (),
    label: str = "feature",
) -> DataFrame:
    """Return one row per group and column, with the aggregates defined by ``build_aggs(column_name)``.

    All columns are aggregated in a single pass and only the result is unpivoted, so the input is
    scanned once and never exploded.
    """
    structs = sql.array(
        sql.struct({label: sql.literal(name), **build_aggs(name)}) for name in columns
    )
    return aggregate(df, group_cols, {"_measures": structs}).selectExpr(
        *map(sql.quote, group_cols), "inline(_measures)"
    )


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the minimum ``order_by`` tuple per key, optionally with the key's row count in ``count_col``."""
    return _select_row_per_key(
        df, keys, order_by, "min", {count_col: "count(*)"} if count_col else {}
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum ``order_by`` tuple per key. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, "max", {})


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: str,
    extra_aggs: Mapping[str, str],
) -> DataFrame:
    # Unlike a window function, partial aggregation reduces a hot key to one row per task before the
    # shuffle. Spark uses sort-based aggregation for structs; with a hash as the leading key, the
    # sort rarely has to compare full rows.
    hashed_df = with_columns(df, {"_hash": f"xxhash64({sql.names(keys)})"})
    agg_df = aggregate(
        hashed_df,
        ["_hash", *keys],
        {"_winner": f"{agg_fn}(struct({sql.names(order_by)}))", **extra_aggs},
    )
    return agg_df.selectExpr(
        *map(sql.quote, keys), "_winner.*", *map(sql.quote, extra_aggs)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted state via Arrow, so that reading it does not trigger a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def uniform_schema(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string in which every column has the same type."""
    return ", ".join(f"{sql.quote(name)} {data_type}" for name in columns)
