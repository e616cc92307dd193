"""Exact rounding of ratios and means.

Ratios are rounded once from the exact quotient, half away from zero, using
integer arithmetic on decimals, so no intermediate floating point or
fixed-scale rounding can shift the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _exact_floor_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative integral decimals, exact.

    ``a - a % b`` is a multiple of ``b``, so the decimal division that
    follows has no remainder to round.
    """
    return ((a - a % b) / b).cast("long")


def div_round_half_up(num: Column | str, den: Column | str, places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` digits; NULL when ``den`` is 0 or NULL.

    Returns a long for ``places == 0`` and a double otherwise.
    """
    n = _c(num).cast(_WIDE) * F.lit(10**places).cast(_WIDE)
    d = _c(den).cast(_WIDE)
    sign = (F.signum(n) * F.signum(d)).cast("long")
    abs_d = F.abs(d)
    twice = (F.abs(n) * 2 + abs_d).cast(_WIDE)
    magnitude = _exact_floor_div(twice, (abs_d * 2).cast(_WIDE))
    quotient = F.when(d != 0, magnitude * sign)
    if places == 0:
        return quotient.cast("long")
    return quotient.cast("double") / F.lit(float(10**places))


def safe_ratio(num: Column | str, den: Column | str, per: int = 1000, places: int = 4) -> Column:
    """``num * per / den`` rounded half up to ``places`` digits; NULL for a zero denominator."""
    return div_round_half_up(_c(num).cast(_WIDE) * F.lit(per), den, places)


def rounded_mean(total: Column, count: Column) -> Column:
    """Mean from a sum and a count, rounded half up to a whole number (long)."""
    return div_round_half_up(total, count, 0)
