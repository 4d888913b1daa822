"""Numeric helpers that safely handle missing values, zeros and extreme magnitudes."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.columns import quoted


def double_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < math.inf, value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if either operand is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def signed_log(value: Column) -> Column:
    """Return the inverse hyperbolic sine, a log-like transform that preserves zeros and signs.

    Spark's built-in ``asinh`` loses precision on large negative values and returns negative infinity
    near -1e8, so this implementation transforms the magnitude and then restores the sign.
    """
    abs_value = F.abs(value.cast("double"))
    abs_asinh = F.log1p(
        abs_value + abs_value * abs_value / (1 + F.sqrt(1 + abs_value * abs_value))
    )
    return F.signum(value) * F.when(
        abs_value > 1e8, F.log(abs_value) + math.log(2)
    ).otherwise(abs_asinh)


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip a value to ``[low, high]``. Return null for null or NaN."""
    return F.when(
        value.isNotNull() & ~F.isnan(value),
        F.least(F.greatest(value, F.lit(low)), F.lit(high)),
    )


def round_column(value: Column, decimals: int) -> Column:
    """Round half away from zero in plain floating point, avoiding ``round``'s decimal arithmetic."""
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    return F.when(
        scaled < 2.0**52, F.signum(value) * F.floor(scaled + 0.5) / scale
    ).otherwise(value)


def round_array(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round a NumPy array exactly as ``round_column`` rounds a column."""
    scale = 10.0**decimals
    with np.errstate(over="ignore"):
        scaled = np.abs(values) * scale
    return np.where(
        scaled < 2.0**52, np.sign(values) * np.floor(scaled + 0.5) / scale, values
    )
