"""Ratios rounded exactly from their integer form.

A ratio ``num / den`` is reported with ``scale`` decimals, rounding the exact
quotient half away from zero.  Decimal division in Spark rounds once to an
intermediate scale and again to the target scale, which can move a value lying
within one intermediate unit of a tie.  Here the quotient is computed from
integers instead, ``q = (2*|n|*10^k + d) div (2*d)``, with Spark's exact
integral ``div``.  A null, zero or negative denominator gives 0; a null
numerator over a positive denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(c: Column, scale: int) -> Column:
    """Exact integer form ``c * 10^scale`` of a value with at most ``scale`` decimals."""
    if scale == 0:
        return c.cast("decimal(38,0)")
    return (c.cast("decimal(38,10)") * F.lit(10**scale)).cast("decimal(38,0)")


def exact_ratio(
    num: str | Column,
    den: str | Column,
    scale: int,
    precision: int,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``num / den`` as ``decimal(precision, scale)``, halves away from zero.

    ``num_scale`` and ``den_scale`` are the number of decimals the inputs carry
    (2 for dollars, 0 for counters), so both are turned into exact integers.
    """
    n, d = _col(num), _col(den)
    n_int, d_int = _int(n, num_scale), _int(d, den_scale)
    # num/den * 10^scale == n_int / d_int * 10^shift
    shift = scale + den_scale - num_scale
    if shift >= 0:
        top = F.abs(n_int) * F.lit(2 * 10**shift) + d_int
        bottom = d_int * F.lit(2)
    else:
        top = F.abs(n_int) * F.lit(2) + d_int * F.lit(10 ** (-shift))
        bottom = d_int * F.lit(2 * 10 ** (-shift))
    units = F.call_function("div", top.cast("decimal(38,0)"), bottom.cast("decimal(38,0)"))
    signed = F.when(n < 0, -units).otherwise(units)
    value = (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value).otherwise(zero)


def _long_ratio(n_int: Column, d_int: Column, shift: int, scale: int, precision: int) -> Column:
    """Same rounding as :func:`exact_ratio` in 64-bit integers, for bounded inputs.

    Used for row-level ratios, whose numerator and denominator are 32-bit
    counters or cents of a ``decimal(12,2)``, so ``2*|n|*10^shift + d`` stays far
    below 2^63 and no wide decimal arithmetic is needed on the hot path.
    """
    units = F.call_function("div", F.abs(n_int) * F.lit(2 * 10**shift) + d_int, d_int * F.lit(2))
    signed = F.when(n_int < 0, -units).otherwise(units)
    value = (signed.cast(f"decimal({precision},0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(d_int > 0, value).otherwise(F.lit(0).cast(f"decimal({precision},{scale})"))


def row_ctr(clicks: str | Column, impressions: str | Column) -> Column:
    """Click-through rate of one row (32-bit counters) as a fraction, ``decimal(10,6)``."""
    return _long_ratio(_col(clicks).cast("long"), _col(impressions).cast("long"), shift=6, scale=6, precision=10)


def row_cpc(spend_usd: str | Column, clicks: str | Column) -> Column:
    """Cost per click of one row in dollars, ``decimal(10,4)``, from ``decimal(12,2)`` spend."""
    cents = (_col(spend_usd).cast("decimal(14,2)") * F.lit(100)).cast("long")
    return _long_ratio(cents, _col(clicks).cast("long"), shift=2, scale=4, precision=10)


def sum_ctr(clicks: str | Column, impressions: str | Column) -> Column:
    """Click-through rate of summed counters (any size), ``decimal(10,6)``."""
    return exact_ratio(clicks, impressions, scale=6, precision=10)


def sum_cpc(spend_usd: str | Column, clicks: str | Column) -> Column:
    """Cost per click of summed spend and clicks, ``decimal(10,4)``."""
    return exact_ratio(spend_usd, clicks, scale=4, precision=10, num_scale=2)
