"""Numeric expression builders. Each takes and returns a SQL expression string.

All transformations propagate nulls. Clamping therefore avoids ``greatest`` and ``least``, which
skip nulls and would replace them with a bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from climasift.functions.sql import all_of, any_of, case, literal

Bounds = tuple[float | None, float | None]


def is_finite(value: str) -> str:
    """Check whether the value is finite. Spark sorts NaN above infinity, so one comparison rejects both."""
    return f"abs(double({value})) < {literal(math.inf)}"


def is_present(value: str, sentinels: Sequence[float] = ()) -> str:
    """Check whether the value is finite and not a missing-value sentinel."""
    return all_of(
        [
            is_finite(value),
            *(f"{value} != {literal(float(sentinel))}" for sentinel in sentinels),
        ]
    )


def present_or_null(value: str, sentinels: Sequence[float] = ()) -> str:
    """Cast the value to double, or return null if it is missing. Adding zero normalizes -0.0 to 0.0."""
    return f"IF({is_present(value, sentinels)}, double({value}) + 0D, NULL)"


def is_below(value: str, bound: float | None) -> str:
    """Check whether the value is strictly below ``bound``. Always false if ``bound`` is None."""
    return "false" if bound is None else f"{value} < {literal(bound)}"


def is_above(value: str, bound: float | None) -> str:
    """Check whether the value is strictly above ``bound``. Always false if ``bound`` is None."""
    return "false" if bound is None else f"{value} > {literal(bound)}"


def is_outside(value: str, bounds: Bounds) -> str:
    """Check whether the value is strictly outside ``bounds``. Evaluates to false for null."""
    low, high = bounds
    return all_of(
        [f"{value} IS NOT NULL", any_of([is_below(value, low), is_above(value, high)])]
    )


def clamp(value: str, bounds: Bounds) -> str:
    """Clamp the value to ``bounds``."""
    low, high = bounds
    return case(
        [(is_below(value, low), literal(low)), (is_above(value, high), literal(high))],
        value,
    )


def log1p_from_zero(value: str) -> str:
    """Compute ``ln(1 + max(value, 0))``."""
    return f"log1p({clamp(value, (0.0, None))})"


def standardize(value: str, mean: float, std: float) -> str:
    """Convert the value to a z-score."""
    return f"(double({value}) - {literal(mean)}) / {literal(std)}"


def unstandardize(z: str, mean: float, std: float) -> str:
    """Convert a z-score back to its original units."""
    return f"double({z}) * {literal(std)} + {literal(mean)}"


def floor_to(value: str, step: float) -> str:
    """Round the value down to a multiple of ``step``. Unlike ``floor``, this is not limited to 64-bit integers."""
    quotient = f"(({value}) / {literal(float(step))})"
    return f"(rint({quotient}) - IF(rint({quotient}) > {quotient}, 1D, 0D)) * {literal(float(step))} + 0D"
