"""Strict numeric conversions used when conforming feeds.

All casts run under ANSI mode: a value that does not fit raises an error
instead of turning into null, so a bad feed stops the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int32(c: str | Column) -> Column:
    """Cast a counter to a 32-bit integer; values outside the range fail the job."""
    return _col(c).cast("int")


def cents_to_usd(cents: str | Column, precision: int = 12) -> Column:
    """Whole cents to dollars as ``decimal(precision, 2)``; exact, overflow fails."""
    return (_col(cents).cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def dollars_to_cents_decimal(dollars: str | Column, precision: int = 12) -> Column:
    """A dollar amount (double or decimal) rounded to whole cents.

    A double is first written as the shortest decimal text that reproduces it,
    then rounded half away from zero (1.005 gives 1.01, -2.345 gives -2.35);
    this is how Spark's double-to-decimal cast behaves.  Overflow fails.
    """
    return _col(dollars).cast(f"decimal({precision},2)")
