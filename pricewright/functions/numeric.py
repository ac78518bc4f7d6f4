"""Small numeric expressions shared by the estimators and the pricing rules."""

from __future__ import annotations

from fractions import Fraction


def clamp(value: str, low: str | float, high: str | float) -> str:
    """Clamp a value to ``[low, high]``. A null returns ``high``, so callers must handle nulls."""
    return f"greatest({low}, least({high}, {value}))"


def is_finite(value: str) -> str:
    """Check whether a double is finite. Spark orders NaN above infinity, so NaN also fails the check."""
    return f"(abs({value}) < double('Infinity'))"


def is_positive_price(value: str) -> str:
    """Check whether a price is finite and positive."""
    return f"({value} > 0 AND {value} < double('Infinity'))"


def zero_if_negligible(value: str, tolerance: float) -> str:
    """Replace a value with zero if its magnitude is below ``tolerance``, treating it as rounding error."""
    return f"if(abs({value}) < {tolerance}, 0D, {value})"


def quantile_rank(count: str, level: float) -> str:
    """Return the one-based rank of a discrete quantile, ``ceil(count * level)``, using exact arithmetic."""
    numerator, denominator = Fraction(str(level)).as_integer_ratio()
    return f"greatest(1, ({count} * {numerator} + {denominator - 1}) div {denominator})"
