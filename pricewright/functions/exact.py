"""Exact monetary arithmetic whose results do not depend on partitioning.

Prices are stored as doubles but interpreted as their printed decimal value. Amounts are summed as whole cents in
38-digit decimals, with fractional cents summed separately. Ties always round away from zero.
"""

from __future__ import annotations

# Terms of this magnitude or larger could overflow a decimal sum.
_DECIMAL_RANGE = 1e24


def price_to_decimal(value: str) -> str:
    """Cast a price below one million to its printed decimal value."""
    return f"CAST({value} AS DECIMAL(24, 18))"


def price(value: str) -> str:
    """Cast a price that is already rounded to the cent to a decimal."""
    return f"CAST({value} AS DECIMAL(12, 2))"


def amount_to_decimal(value: str) -> str:
    """Cast an amount that is already rounded to the cent to a decimal."""
    return f"CAST({value} AS DECIMAL(26, 2))"


def double(value: str, places: int | None = None) -> str:
    """Cast a decimal to the nearest double, rounding it first if ``places`` is given."""
    return f"CAST({value if places is None else f'round({value}, {places})'} AS DOUBLE)"


def price_to_cents(value: str) -> str:
    """Convert a price to the nearest whole number of cents, as a bigint."""
    return f"CAST(rint(({value}) * 100) AS BIGINT)"


def cents(value: str) -> str:
    """Convert an amount to the nearest whole cents, as a decimal wide enough for sums and products."""
    # Both branches give the same number for a whole-cent amount. The first is several times faster.
    return f"CAST(if(abs({value}) < 1e12, {price_to_cents(value)}, floor({amount_to_decimal(value)} * 100)) AS DECIMAL(28, 0))"


def from_cents(value: str) -> str:
    """Convert a whole number of cents to an amount."""
    return f"(({value}) / 100D)"


def round_quotient(numerator: str, denominator: str) -> str:
    """Round a non-negative quotient to the nearest integer.

    Decimal division rounds its result, so a value just below a half could end up rounding up. Subtracting
    the remainder before dividing avoids this double rounding.
    """
    dividend = f"(2 * ({numerator}) + ({denominator}))"
    divisor = f"(2 * ({denominator}))"
    return f"(({dividend} - {dividend} % {divisor}) / {divisor})"


def line_amount(unit_price: str, quantity: str) -> str:
    """Multiply a cleaned price by a positive quantity and round to the cent."""
    unit_cents = price_to_cents(unit_price)
    decimal_cents = f"CAST({unit_cents} AS DECIMAL(9, 0)) * {quantity} + floor({_weighted_fractional_cents(unit_price, quantity)} + 0.5)"
    fits_64_bits = f"{_is_whole_cents(unit_price)} AND {quantity} < 1e9"
    return f"if({fits_64_bits}, {from_cents(f'{unit_cents} * {quantity}')}, {from_cents(decimal_cents)})"


def total(amount: str, weight: str = "1") -> str:
    """Build an aggregate that sums amounts already rounded to the cent."""
    return from_cents(f"sum({cents(amount)} * {weight})")


def mean_price(value: str, weight: str = "1", places: int | None = None) -> str:
    """Build an aggregate for the weighted mean of cleaned prices."""
    return double(
        f"{_add_fractional_cents(f'sum({price_to_cents(value)} * {weight})', value, weight)} / sum({weight})",
        places,
    )


def weighted_sum(
    value: str, weight: str, places: int | None = None, divisor: str = "1"
) -> str:
    """Build an aggregate for the integer-weighted sum of finite values of any magnitude, divided by ``divisor``.

    Terms outside the decimal range are summed separately, so the other terms lose no precision. Digits above
    the lowest 18 are added to the result as a double, which is the most precision they can retain.
    """
    in_range = f"greatest(abs({value}), abs({value} * {weight})) < {_DECIMAL_RANGE}"
    total_cents = f"sum(if({in_range}, {cents(value)} * {weight}, NULL))"
    low_digits = f"coalesce({total_cents} % {10**18}, 0)"
    high_digits = from_cents(f"coalesce({total_cents}, 0) - {low_digits}")
    out_of_range_sum = f"sum(if({in_range}, 0, {value} * {weight}))"
    exact_part = double(
        f"try_divide({_add_fractional_cents(low_digits, value, weight)}, {divisor})",
        places,
    )
    return f"({exact_part} + try_divide({high_digits} + {out_of_range_sum}, {divisor}))"


def mean(value: str, places: int | None = None) -> str:
    """Build an aggregate for the mean of finite values of any magnitude."""
    return weighted_sum(value, "1", places, divisor=f"count({value})")


def _add_fractional_cents(total_cents: str, value: str, weight: str) -> str:
    """Build an aggregate that adds fractional cents back to a whole-cent sum, giving a decimal amount."""
    fractional_sum = f"coalesce(sum(if({_is_whole_cents(value)}, NULL, {_weighted_fractional_cents(value, weight)})), 0)"
    return f"((CAST({total_cents} AS DECIMAL(18, 0)) + CAST({fractional_sum} AS DECIMAL(34, 16))) * 0.01)"


def _weighted_fractional_cents(value: str, weight: str) -> str:
    """Return the residual from rounding a value to the cent, in cents, multiplied by an integer weight."""
    residual = f"CAST({value} AS DECIMAL(33, 18)) * 100 - CAST({cents(value)} AS DECIMAL(18, 0))"
    return f"CAST({residual} AS DECIMAL(17, 16)) * CAST({weight} AS DECIMAL(19, 0))"


def _is_whole_cents(value: str) -> str:
    """Check for a whole-cent value. Doubles of 1e15 or more are too coarse to print more than two decimal places."""
    return f"(rint({value} * 100) / 100 = {value} OR abs({value}) >= 1e15)"
