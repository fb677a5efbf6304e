"""Exact half-away-from-zero rounding of ratios.

Rounding a double such as 1.005 is ambiguous (it is stored as 1.00499...), so
reports round the exact rational value instead: numerator and denominator stay
integers (or unscaled decimals) and the rounding is done with integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integers, exact: the difference is a multiple of b."""
    return ((a - a % b) / b).cast(_INT)


def div_round_decimal(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a decimal.

    ``num`` and ``den`` must be integral (ints or scale-0 decimals). NULL when
    either is NULL or ``den`` is 0.
    """
    scale = 10 ** places
    n = num.cast(_INT)
    d = den.cast(_INT)
    an = F.abs(n)
    ad = F.abs(d)
    safe_d = F.when(ad == 0, F.lit(1).cast(_INT)).otherwise(ad)
    q = _int_div(an * (2 * scale) + safe_d, safe_d * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = (signed / F.lit(scale).cast(_INT)).cast(f"decimal(38,{places})")
    return F.when(ad != 0, out)


def div_round(num: Column, den: Column, places: int) -> Column:
    """As :func:`div_round_decimal`, returned as a double."""
    return div_round_decimal(num, den, places).cast("double")


def unscaled(money: Column, scale: int = 2) -> Column:
    """A fixed-scale decimal amount as an integer count of its smallest unit."""
    return (money * (10 ** scale)).cast(_INT)
