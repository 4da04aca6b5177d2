"""Performance reports over current spend (one row per platform, campaign and day).

Current spend holds each campaign-day once at its latest delivered values, so
the number of rows of a campaign in a period is its number of active days and
distinct campaigns per day are simply rows.  Periods longer than a day are
summed in two steps, first per campaign and period and then per period, which
keeps every step a partial (map-side combined) aggregation and avoids Spark's
expand-based distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlake.functions.calendar import calendar_columns, iso_week_start, iso_year
from spendlake.operators.star import CALENDAR_END, CALENDAR_START, MART_COLUMNS, campaign_key, ratio_columns


def _sums(spend_type: str = "decimal(14,2)"):
    return [
        F.sum("impressions").cast("bigint").alias("total_impressions"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        F.sum("spend_usd").cast(spend_type).alias("total_spend_usd"),
    ]


def daily_channel_sums(current: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Active campaigns and summed measures of each calendar day and platform."""
    in_calendar = current.where(F.col("spend_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return in_calendar.groupBy(F.col("spend_date").alias("date_day"), "platform").agg(F.count("*").alias("active_campaigns"), *_sums())


def daily_channel_performance(current: DataFrame, lookup: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """The channel mart over current spend, each campaign-day counted once."""
    return labelled_channel_days(daily_channel_sums(current, start, end), lookup)


def labelled_channel_days(daily: DataFrame, lookup: DataFrame) -> DataFrame:
    """The channel mart from its daily sums: calendar attributes, channel labels and ratios added."""
    labelled = daily.join(lookup.select("platform", "channel_name", "channel_group"), "platform", "left")
    cal = calendar_columns("date_day", with_day_of_week=False)
    return labelled.select(
        "date_day",
        *cal,
        "platform",
        "channel_name",
        "channel_group",
        F.col("active_campaigns").cast("bigint").alias("active_campaigns"),
        "total_impressions",
        "total_clicks",
        "total_spend_usd",
        *ratio_columns("total_clicks", "total_impressions", "total_spend_usd"),
    ).select(*MART_COLUMNS)


def _period_rollup(current: DataFrame, lookup: DataFrame, period_cols: list[str]) -> DataFrame:
    dated = current.where(F.col("spend_date").isNotNull())
    per_campaign = dated.groupBy("platform", *period_cols, "campaign_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("spend_usd").alias("spend_usd")
    )
    per_period = per_campaign.groupBy("platform", *period_cols).agg(F.count("*").alias("active_campaigns"), *_sums())
    labelled = per_period.join(lookup.select("platform", "channel_name", "channel_group"), "platform", "left")
    return labelled.select(
        "platform",
        *period_cols,
        "channel_name",
        "channel_group",
        F.col("active_campaigns").cast("bigint").alias("active_campaigns"),
        "total_impressions",
        "total_clicks",
        "total_spend_usd",
        *ratio_columns("total_clicks", "total_impressions", "total_spend_usd"),
    )


def weekly_channel_performance(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per platform and ISO 8601 week (Monday start), every dated row included."""
    dated = current.where(F.col("spend_date").isNotNull()).withColumns(
        {
            "iso_year": iso_year("spend_date").cast("int"),
            "iso_week": F.weekofyear("spend_date").cast("int"),
            "week_start": iso_week_start("spend_date"),
        }
    )
    return _period_rollup(dated, lookup, ["iso_year", "iso_week", "week_start"])


def monthly_channel_performance(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per platform and calendar month of the spend date."""
    dated = current.where(F.col("spend_date").isNotNull()).withColumns(
        {"year": F.year("spend_date").cast("int"), "month": F.month("spend_date").cast("int")}
    )
    return _period_rollup(dated, lookup, ["year", "month"])


def campaign_lifetime(current: DataFrame) -> DataFrame:
    """Lifetime totals per platform and campaign, with the name of its latest day."""
    per_campaign = current.groupBy("platform", "campaign_id").agg(
        F.max_by("campaign_name", "spend_date").alias("campaign_name"),
        F.min("spend_date").alias("first_seen_date"),
        F.max("spend_date").alias("last_seen_date"),
        F.count("*").cast("bigint").alias("active_days"),
        *_sums(),
    )
    return per_campaign.select(
        "platform",
        "campaign_id",
        campaign_key().alias("campaign_key"),
        "campaign_name",
        "first_seen_date",
        "last_seen_date",
        "active_days",
        "total_impressions",
        "total_clicks",
        "total_spend_usd",
        *ratio_columns("total_clicks", "total_impressions", "total_spend_usd"),
    )


def campaign_dimension_current(current: DataFrame) -> DataFrame:
    """One row per platform and campaign over current spend, named by its latest day.

    Unlike the name-grained campaign dimension, a renamed campaign keeps one
    row (and one key), so joining facts to it never multiplies them;
    ``names`` tells how many names the campaign was delivered under.
    """
    per_campaign = current.groupBy("platform", "campaign_id").agg(
        F.max_by("campaign_name", "spend_date").alias("campaign_name"),
        F.count_distinct("campaign_name").cast("bigint").alias("names"),
        F.min("spend_date").alias("first_seen_date"),
        F.max("spend_date").alias("last_seen_date"),
    )
    return per_campaign.select(
        campaign_key().alias("campaign_key"), "campaign_id", "campaign_name", "platform", "names", "first_seen_date", "last_seen_date"
    )


def top_campaigns_by_spend(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending campaigns per platform and month.

    Ties go to the smaller ``campaign_id`` text.  ``row_number() <= k`` lets
    Spark insert a per-partition group limit before the shuffle, so each
    month's window sorts at most ``k`` rows per input partition.
    """
    monthly = (
        current.where(F.col("spend_date").isNotNull())
        .groupBy("platform", F.year("spend_date").cast("int").alias("year"), F.month("spend_date").cast("int").alias("month"), "campaign_id")
        .agg(F.sum("spend_usd").cast("decimal(14,2)").alias("total_spend_usd"))
        .where(F.col("total_spend_usd").isNotNull())
    )
    order = Window.partitionBy("platform", "year", "month").orderBy(F.col("total_spend_usd").desc(), F.col("campaign_id").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("platform", "year", "month", F.col("rank").cast("int"), "campaign_id", "total_spend_usd")
