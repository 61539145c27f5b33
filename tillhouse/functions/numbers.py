"""Exact decimal arithmetic and numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY

# An unsigned decimal: digits, optionally a point and more digits, nothing else.
# \z anchors at the very end, so a trailing newline does not match.
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
_LONG_MAX = 9223372036854775807


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def exact_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, exact (decimal(21,2), no rounding)."""
    return _c(quantity).cast("decimal(10,0)") * _c(unit_price)


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price stored as decimal(10,2); overflow raises under ANSI mode."""
    return exact_amount(quantity, unit_price).cast(MONEY)


def parse_population(col: Column | str) -> Column:
    """Listed population text to a whole number, or NULL.

    Only plain unsigned decimals are accepted (``^[0-9]+(\\.[0-9]+)?\\z``);
    they are rounded half away from zero, so 12.5 gives 13 and 12.49 gives 12.
    Signs, exponents, blanks, commas, a trailing newline, ``NaN`` and values
    beyond the bigint range give NULL.  The integer part and the first
    fractional digit decide the rounding, so no precision is lost.
    """
    c = _c(col)
    whole = F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("decimal(20,0)")
    first_fraction_digit = F.regexp_extract(c, r"^[0-9]+\.([0-9])", 1)
    value = whole + F.when(first_fraction_digit >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    return F.when(c.rlike(UNSIGNED_DECIMAL) & (value <= F.lit(_LONG_MAX)), value.cast("long"))


def round_div(num: Column, den: Column, num_scale: int, den_scale: int, scale: int) -> Column:
    """``round(num / den, scale)``, half away from zero, computed exactly.

    ``num`` and ``den`` are decimals or integers whose scales are given.  Both
    are turned into integers, and the rounded quotient is found by integer
    division, so there is no intermediate rounding (Spark's decimal division
    rounds to a limited scale first, which can flip a half).  The result is
    ``decimal(38, scale)``; a zero or NULL denominator gives NULL.
    """
    n = (num * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    d = (den * F.lit(10 ** den_scale)).cast("decimal(38,0)")
    shift = scale + den_scale - num_scale
    if shift >= 0:
        n = (n * F.lit(10 ** shift)).cast("decimal(38,0)")
    else:
        d = (d * F.lit(10 ** (-shift))).cast("decimal(38,0)")
    d = F.nullif(d, F.lit(0).cast("decimal(38,0)"))
    twice_d = (F.abs(d) * 2).cast("decimal(38,0)")
    raised = (F.abs(n) * 2 + F.abs(d)).cast("decimal(38,0)")
    # Without its remainder the division is exact; a quotient too large for the type raises an error.
    magnitude = ((raised - raised % twice_d) / twice_d).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(38,0)") / F.lit(10 ** scale)
    return value.cast(f"decimal(38,{scale})")


def percent_change(current: Column, previous: Column, money_scale: int = 2, scale: int = 2) -> Column:
    """``100 * (current - previous) / previous``, rounded half away from zero.

    NULL when ``previous`` is NULL or zero.
    """
    return round_div((current - previous) * F.lit(100), previous, money_scale, money_scale, scale)
