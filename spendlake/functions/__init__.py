"""Column-level building blocks shared by every layer."""

from spendlake.functions.calendar import calendar_columns, date_spine, iso_week_start, iso_year
from spendlake.functions.keys import SURROGATE_NULL, surrogate_key
from spendlake.functions.money import cents_to_usd, dollars_to_cents_decimal, strict_int32
from spendlake.functions.ratios import exact_ratio, row_cpc, row_ctr, sum_cpc, sum_ctr
from spendlake.functions.timestamps import ISO_DATETIME_PATTERN, parse_iso_timestamp, seconds_between, since_epoch, to_ntz

__all__ = [
    "ISO_DATETIME_PATTERN",
    "SURROGATE_NULL",
    "calendar_columns",
    "cents_to_usd",
    "date_spine",
    "dollars_to_cents_decimal",
    "exact_ratio",
    "iso_week_start",
    "iso_year",
    "parse_iso_timestamp",
    "row_cpc",
    "row_ctr",
    "seconds_between",
    "since_epoch",
    "sum_cpc",
    "sum_ctr",
    "strict_int32",
    "surrogate_key",
    "to_ntz",
]
