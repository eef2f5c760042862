"""Deterministic hash-based sampling.

Rows are selected by a hash of the seed and their unique key. Every run therefore samples the same
rows, regardless of input order, partitioning or task retries.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climasift.frames import aggregate, select
from climasift.functions.sql import literal, quote

SEED = 42

# Histogram levels per power of two of the hash value; each level keeps 4.4% more rows than the previous one.
_LEVELS_PER_EXPONENT = 16


def uniform_hash_expr(key: str, seed: int = SEED) -> str:
    """Return a SQL expression that hashes the seed and the key column to a uniform value in (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({seed}L, {quote(key)}), 12) + 0.5D) / {literal(2.0**52)})"


def sample_rows(
    df: DataFrame, fraction: float, key: str, seed: int = SEED
) -> DataFrame:
    """Take a Bernoulli sample, keeping each row independently with probability ``fraction``."""
    return df.where(f"{uniform_hash_expr(key, seed)} < {literal(float(fraction))}")


def sample_n(df: DataFrame, size: int, key: str, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    A plain top-n would send ``size`` rows from every partition to one task. Instead, a histogram of
    the hash values (under 900 rows) gives a threshold that prefilters the input to just over ``size`` rows.
    """
    hash_expr = uniform_hash_expr(key, seed)
    level = f"ceil(log2({hash_expr}) * {_LEVELS_PER_EXPONENT})"
    histogram = sorted(
        aggregate(
            select(df, [], {"level": level}), ["level"], {"rows": "count(*)"}
        ).collect()
    )
    for (threshold, _), cumulative_count in zip(
        histogram, accumulate(count for _, count in histogram), strict=True
    ):
        if cumulative_count > size:
            return (
                df.where(f"{level} <= {threshold}")
                .orderBy(F.expr(hash_expr), quote(key))
                .limit(size)
            )
    return df


def capped_sample(
    df: DataFrame, fraction: float, limit: int, key: str, seed: int = SEED
) -> DataFrame:
    """Apply :func:`sample_rows`, then downsample uniformly to at most ``limit`` rows."""
    return sample_n(sample_rows(df, fraction, key, seed), limit, key, seed)
