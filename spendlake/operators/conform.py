"""Raw loading stamps and the bronze conform step.

The two spend feeds name the same things differently; one mapping per feed
(:class:`SpendFeed`) drives a single conform function, so both land in the
shared spend shape with the same casts.  Casts are strict (ANSI): a counter
outside the 32-bit range or a spend that does not fit ``decimal(12,2)`` fails
the job instead of becoming null.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.money import cents_to_usd, dollars_to_cents_decimal, strict_int32
from spendlake.functions.timestamps import parse_iso_timestamp, to_ntz


@dataclass(frozen=True)
class SpendFeed:
    """Where one platform's feed keeps each field of the shared spend shape."""

    platform: str
    id_col: str
    name_col: str
    date_col: str
    impressions_col: str
    clicks_col: str
    spend_col: str
    spend_in_cents: bool

    def spend_usd(self) -> Column:
        if self.spend_in_cents:
            return cents_to_usd(self.spend_col)
        return dollars_to_cents_decimal(self.spend_col)


META = SpendFeed("meta", "campaign_id", "campaign_name", "date", "impressions", "clicks", "spend_cents", True)
GOOGLE = SpendFeed("google", "ad_group_id", "ad_group_name", "report_date", "imps", "clks", "cost_usd", False)
SPEND_FEEDS = {"meta": META, "google": GOOGLE}

SPEND_COLUMNS = [
    "campaign_id",
    "campaign_name",
    "spend_date",
    "impressions",
    "clicks",
    "spend_usd",
    "platform",
    "_bronze_loaded_at",
]

CUSTOMER_COLUMNS = [
    "customer_id",
    "email",
    "full_name",
    "plan_tier",
    "signup_date",
    "_loaded_at",
    "referral_source",
]


def _as_of(as_of: str | dt.datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else to_ntz(as_of)


def stamp_load_time(df: DataFrame, as_of: str | dt.datetime, col: str = "_loaded_at") -> DataFrame:
    """Every feed column unchanged, then one load time on every row (replacing any earlier stamp)."""
    kept = [F.col(f"`{c}`") for c in df.columns if c != col]
    return df.select(*kept, _as_of(as_of).alias(col))


def move_load_time_last(df: DataFrame, col: str = "_loaded_at") -> DataFrame:
    """Keep the feed's own load time, parsed from ISO 8601 text, as the last column."""
    kept = [F.col(f"`{c}`") for c in df.columns if c != col]
    ts = F.col(col)
    parsed = parse_iso_timestamp(ts) if dict(df.dtypes)[col] == "string" else ts.cast("timestamp_ntz")
    return df.select(*kept, parsed.alias(col))


def conform_spend(raw: DataFrame, feed: SpendFeed, as_of=None, with_extracted_at: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One feed's rows in the shared spend shape, one output row per raw row.

    ``as_of`` fills ``_bronze_loaded_at``; with ``with_extracted_at`` the
    delivery time is carried too (and ``as_of`` may be omitted).  ``carry`` names
    further columns to keep as they are.
    """
    cols = [
        F.col(feed.id_col).cast("string").alias("campaign_id"),
        F.col(feed.name_col).cast("string").alias("campaign_name"),
        F.col(feed.date_col).cast("date").alias("spend_date"),
        strict_int32(feed.impressions_col).alias("impressions"),
        strict_int32(feed.clicks_col).alias("clicks"),
        feed.spend_usd().alias("spend_usd"),
        F.lit(feed.platform).alias("platform"),
    ]
    if as_of is not None:
        cols.append(_as_of(as_of).alias("_bronze_loaded_at"))
    if with_extracted_at:
        cols.append(F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"))
    return raw.select(*cols, *carry)


def conform_meta_spend(raw: DataFrame, as_of) -> DataFrame:
    """Bronze Meta spend: renamed date, 32-bit counters, cents to dollars, platform tag."""
    return conform_spend(raw, META, as_of)


def conform_google_spend(raw: DataFrame, as_of) -> DataFrame:
    """Bronze Google spend: the Google column names resolved into the shared shape."""
    return conform_spend(raw, GOOGLE, as_of)


def stg_spend_union(*feeds: DataFrame) -> DataFrame:
    """Stack conformed feeds, keeping every row (``UNION ALL`` by column name)."""
    out = feeds[0]
    for other in feeds[1:]:
        out = out.unionByName(other)
    return out


def conform_customers(raw: DataFrame, as_of=None) -> DataFrame:
    """Bronze customers: typed key, sign-up date and load time; text passed unchanged.

    ``raw`` may carry ``_loaded_at`` as ISO text (the feed) or as a parsed
    timestamp (the raw table).  ``referral_source`` is null where the feed
    does not have it yet.
    """
    ts = F.col("_loaded_at")
    loaded = parse_iso_timestamp(ts) if dict(raw.dtypes)["_loaded_at"] == "string" else ts.cast("timestamp_ntz")
    referral = F.col("referral_source").cast("string") if "referral_source" in raw.columns else F.lit(None).cast("string")
    cols = [
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("email").cast("string").alias("email"),
        F.col("full_name").cast("string").alias("full_name"),
        F.col("plan_tier").cast("string").alias("plan_tier"),
        F.col("signup_date").cast("date").alias("signup_date"),
        loaded.alias("_loaded_at"),
        referral.alias("referral_source"),
    ]
    if as_of is not None:
        cols.append(_as_of(as_of).alias("_bronze_loaded_at"))
    return raw.select(*cols)


def spend_deliveries(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Raw rows of both feeds, conformed, with their delivery time.

    Columns: platform, campaign_id, spend_date, campaign_name, impressions,
    clicks, spend_usd, extracted_at.
    """
    cols = ["platform", "campaign_id", "spend_date", "campaign_name", "impressions", "clicks", "spend_usd", "extracted_at"]
    meta = conform_spend(meta_raw, META, with_extracted_at=True).select(*cols)
    google = conform_spend(google_raw, GOOGLE, with_extracted_at=True).select(*cols)
    return meta.unionByName(google)
