"""Timestamp parsing and arithmetic on zone-less (``timestamp_ntz``) values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time as the customer extracts write it: yyyy-MM-ddTHH:mm:ss,
# an optional fraction and an optional trailing Z (UTC).
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

_EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_ntz(value: str | dt.datetime | dt.date) -> Column:
    """A literal ``timestamp_ntz`` from text or a Python datetime, independent of the session zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def parse_iso_timestamp(c: str | Column, strict: bool = True) -> Column:
    """Parse ISO 8601 text with an optional ``Z`` into ``timestamp_ntz``.

    The trailing ``Z`` means UTC, so the wall-clock value is kept as it is.
    With ``strict`` a non-null text that is not an ISO date-time (or names an
    impossible date) fails the job; otherwise it gives null.
    """
    text = _col(c)
    body = F.regexp_replace(text, "Z$", "")
    well_formed = text.rlike(ISO_DATETIME_PATTERN)
    if strict:
        bad = F.raise_error(F.concat(F.lit("not an ISO 8601 date-time: "), text))
        return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(
            well_formed, body.cast("timestamp_ntz")
        ).otherwise(bad.cast("timestamp_ntz"))
    return F.when(well_formed, F.try_to_timestamp(body, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")).cast("timestamp_ntz"))


def since_epoch(c: str | Column) -> Column:
    """Time since 1970-01-01 of a ``timestamp_ntz`` as a day-time interval.

    Subtracting two zone-less timestamps involves no time zone, so the result
    orders exactly like the wall-clock values and can be negated; casting to a
    zoned timestamp instead would depend on the session zone and its daylight
    saving gaps.
    """
    return _col(c) - F.lit(_EPOCH).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both ``timestamp_ntz``), truncated."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")
