"""The star schema: calendar and campaign dimensions, the daily spend fact and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.calendar import calendar_columns, date_spine
from spendlake.functions.keys import surrogate_key
from spendlake.functions.ratios import row_cpc, row_ctr, sum_cpc, sum_ctr

CALENDAR_START = "2024-01-01"
CALENDAR_END = "2026-12-31"

FACT_COLUMNS = [
    "spend_key",
    "campaign_key",
    "date_key",
    "platform",
    "impressions",
    "clicks",
    "spend_usd",
    "cpc_usd",
    "ctr",
]

MART_COLUMNS = [
    "date_day",
    "year",
    "quarter",
    "month",
    "iso_week",
    "is_weekend",
    "platform",
    "channel_name",
    "channel_group",
    "active_campaigns",
    "total_impressions",
    "total_clicks",
    "total_spend_usd",
    "ctr",
    "cpc_usd",
]


def campaign_key(platform="platform", campaign_id="campaign_id"):
    """Surrogate key of a campaign: platform and id, so equal ids on two platforms differ."""
    return surrogate_key(platform, campaign_id)


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END, inclusive: bool = True) -> DataFrame:
    """One row per calendar day with its attributes; ``date_key`` equals the day."""
    spine = date_spine(spark, start, end, inclusive)
    return spine.select(F.col("date_day").alias("date_key"), "date_day", *calendar_columns("date_day"))


def dim_campaign(stg_spend: DataFrame) -> DataFrame:
    """One row per platform, campaign id and exact name, with first and last seen days.

    A renamed campaign keeps one row per name, all sharing one key; the
    uniqueness test on ``campaign_key`` reports it.
    """
    return (
        stg_spend.groupBy("platform", "campaign_id", "campaign_name")
        .agg(F.min("spend_date").alias("first_seen_date"), F.max("spend_date").alias("last_seen_date"))
        .select(
            campaign_key().alias("campaign_key"),
            "campaign_id",
            "campaign_name",
            "platform",
            "first_seen_date",
            "last_seen_date",
        )
    )


def dim_campaign_latest_name(stg_spend: DataFrame) -> DataFrame:
    """One row per platform and campaign id, named as on its greatest spend date.

    ``stg_spend`` holds one row per campaign and day, so that name is unique.
    """
    return stg_spend.groupBy("platform", "campaign_id").agg(
        F.max_by("campaign_name", "spend_date").alias("campaign_name"),
        F.min("spend_date").alias("first_seen_date"),
        F.max("spend_date").alias("last_seen_date"),
    ).select(campaign_key().alias("campaign_key"), "campaign_id", "campaign_name", "platform", "first_seen_date", "last_seen_date")


def fct_daily_spend(stg_spend: DataFrame) -> DataFrame:
    """One fact row per staged row: keys hashed in place, measures and row-level ratios.

    The campaign key is recomputed from the row rather than looked up, so the
    fact needs no join and no shuffle.
    """
    return stg_spend.select(
        surrogate_key("platform", "campaign_id", "spend_date").alias("spend_key"),
        campaign_key().alias("campaign_key"),
        F.col("spend_date").alias("date_key"),
        "platform",
        "impressions",
        "clicks",
        "spend_usd",
        row_cpc("spend_usd", "clicks").alias("cpc_usd"),
        row_ctr("clicks", "impressions").alias("ctr"),
    )


def ratio_columns(clicks: str, impressions: str, spend: str, ctr_name: str = "ctr", cpc_name: str = "cpc_usd"):
    """CTR and CPC recomputed from summed measures, never averaged from row ratios."""
    return [sum_ctr(clicks, impressions).alias(ctr_name), sum_cpc(spend, clicks).alias(cpc_name)]


def active_campaigns(df: DataFrame, by: list[str], key: str = "campaign_key") -> DataFrame:
    """Exact distinct ``key`` per group; any row counts, even at zero spend."""
    return df.groupBy(*by).agg(F.count_distinct(key).cast("bigint").alias("active_campaigns"))


def ratio_of_sums(df: DataFrame, by: list[str], num: str, den: str, scale: int, num_scale: int = 0, name: str = "ratio") -> DataFrame:
    """``sum(num) / sum(den)`` per group, rounded exactly; 0 unless the summed denominator is positive."""
    from spendlake.functions.ratios import exact_ratio

    sums = df.groupBy(*by).agg(F.sum(num).alias("_num"), F.sum(den).alias("_den"))
    return sums.select(*by, exact_ratio("_num", "_den", scale=scale, precision=10, num_scale=num_scale).alias(name))


def join_fact_campaign(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Inner join on ``campaign_key``; each fact row meets every dimension row of its key.

    The platform comes from the dimension.  No broadcast hint: the dimension
    grows with the number of campaigns, so adaptive execution decides from its
    measured size.
    """
    return fact.drop("platform").join(campaigns.select("campaign_key", "platform", "campaign_id", "campaign_name"), "campaign_key", "inner")


def join_fact_date(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Inner join on ``date_key``; facts outside the calendar drop out.

    The calendar is generated from two bounds, so its size is known (one row
    per day) and broadcasting it is always safe.
    """
    return fact.join(F.broadcast(dates), "date_key", "inner")


def join_channel_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on ``platform``; an unmapped platform keeps null channel labels."""
    return df.join(lookup.select("platform", "channel_name", "channel_group"), "platform", "left")


def agg_channel_performance(
    fact: DataFrame, campaigns: DataFrame, dates: DataFrame, lookup: DataFrame, one_row_a_day: bool = False
) -> DataFrame:
    """Daily spend per platform with calendar attributes, channel labels and ratios of sums.

    Each fact row joins every dimension row with its ``campaign_key`` (a
    renamed campaign's facts count once per name) and its calendar day.  The
    fact is first summed per campaign and day, which collapses a hot campaign
    map-side before any shuffle; each campaign-day is then weighted by the
    number of dimension rows sharing its key, which is what the row-level
    join would have produced.

    ``one_row_a_day`` says that no campaign has two fact rows on a day, which saves that first sum.
    """
    per_campaign_day = fact if one_row_a_day else fact.groupBy("campaign_key", "date_key").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend_usd").alias("spend_usd"),
    )
    names_per_key = campaigns.groupBy("campaign_key", "platform").agg(F.count("*").alias("_rows"))
    per_campaign_day = per_campaign_day.select("campaign_key", "date_key", "impressions", "clicks", "spend_usd")
    calendar = dates.select("date_key", "date_day", "year", "quarter", "month", "iso_week", "is_weekend")
    joined = join_fact_date(per_campaign_day.join(names_per_key, "campaign_key", "inner"), calendar)
    joined = join_channel_lookup(joined, lookup)
    grouped = joined.groupBy(
        "date_day", "year", "quarter", "month", "iso_week", "is_weekend", "platform", "channel_name", "channel_group"
    ).agg(
        F.count_distinct("campaign_key").alias("active_campaigns"),
        F.sum(F.col("impressions") * F.col("_rows")).cast("bigint").alias("total_impressions"),
        F.sum(F.col("clicks") * F.col("_rows")).cast("bigint").alias("total_clicks"),
        F.sum(F.col("spend_usd") * F.col("_rows")).cast("decimal(14,2)").alias("total_spend_usd"),
    )
    return grouped.select(
        *MART_COLUMNS[:9],
        F.col("active_campaigns").cast("bigint").alias("active_campaigns"),
        "total_impressions",
        "total_clicks",
        "total_spend_usd",
        *ratio_columns("total_clicks", "total_impressions", "total_spend_usd"),
    )
