"""Calendar generation and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_spine(
    spark: SparkSession, start: str | dt.date, end: str | dt.date, inclusive: bool = True, name: str = "date_day"
) -> DataFrame:
    """One row per day from ``start`` to ``end`` (``end`` included unless ``inclusive`` is false).

    Built with ``spark.range`` over the day offsets, so the rows are spread
    over tasks rather than exploded from one array.
    """
    first, last = _date(start), _date(end)
    days = (last - first).days + (1 if inclusive else 0)
    return spark.range(max(days, 0)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def iso_week_start(d: str | Column) -> Column:
    """The Monday that starts the ISO 8601 week holding ``d``."""
    return F.date_sub(_col(d), F.weekday(_col(d)))


def iso_year(d: str | Column) -> Column:
    """ISO 8601 week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(iso_week_start(d), 3))


def calendar_columns(d: str | Column, with_day_of_week: bool = True) -> list[Column]:
    """Year, quarter, month, ISO week, weekday (Sunday = 0) and weekend flag of a date.

    ``year`` is the calendar year while ``iso_week`` is the ISO week, so
    2024-12-30 is year 2024 in week 1.  Spark numbers Sunday 1 and Saturday 7,
    hence the ``- 1``.
    """
    c = _col(d)
    dow = (F.dayofweek(c) - 1).cast("int")
    cols = [
        F.year(c).cast("int").alias("year"),
        F.quarter(c).cast("int").alias("quarter"),
        F.month(c).cast("int").alias("month"),
        F.weekofyear(c).cast("int").alias("iso_week"),
    ]
    if with_day_of_week:
        cols.append(dow.alias("day_of_week"))
    cols.append(dow.isin(0, 6).alias("is_weekend"))
    return cols
