"""Time-series reports over current spend (one row per platform, campaign and day).

Per-campaign windows are partitioned by (platform, campaign_id): a partition
holds one row per active day of one campaign, so its size is bounded by the
length of the calendar, not by the volume of data.  Per-platform windows run
over daily totals (one row per platform and day) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.ratios import sum_cpc, sum_ctr

CAMPAIGN = ["platform", "campaign_id"]


def _dated(current: DataFrame) -> DataFrame:
    return current.where(F.col("spend_date").isNotNull())


def campaign_daily_change(current: DataFrame) -> DataFrame:
    """Each campaign-day beside the campaign's previous active day."""
    w = Window.partitionBy(*CAMPAIGN).orderBy("spend_date")
    prev_date = F.lag("spend_date").over(w)
    prev_spend = F.lag("spend_usd").over(w)
    return _dated(current).select(
        *CAMPAIGN,
        "spend_date",
        "spend_usd",
        prev_date.alias("prev_spend_date"),
        F.datediff("spend_date", prev_date).cast("int").alias("days_since_prev"),
        prev_spend.alias("prev_spend_usd"),
        (F.col("spend_usd") - prev_spend).cast("decimal(13,2)").alias("spend_change_usd"),
    )


def campaign_spend_anomalies(current: DataFrame, lookback_days: int = 28, min_rows: int = 7, threshold_sd: float = 3.0) -> DataFrame:
    """Campaign-days whose spend departs by more than ``threshold_sd`` population
    standard deviations from the campaign's previous ``lookback_days`` days."""
    rows = _dated(current).where(F.col("spend_usd").isNotNull()).withColumn("_day", F.unix_date("spend_date"))
    w = Window.partitionBy(*CAMPAIGN).orderBy("_day").rangeBetween(-lookback_days, -1)
    x = F.col("spend_usd").cast("double")
    scored = rows.select(
        *CAMPAIGN,
        "spend_date",
        "spend_usd",
        F.count(x).over(w).cast("bigint").alias("baseline_rows"),
        F.avg(x).over(w).alias("trailing_mean"),
        F.stddev_pop(x).over(w).alias("trailing_sd"),
    )
    deviation = F.col("spend_usd").cast("double") - F.col("trailing_mean")
    return scored.where(
        (F.col("baseline_rows") >= min_rows) & (F.col("trailing_sd") > 0) & (F.abs(deviation) > threshold_sd * F.col("trailing_sd"))
    ).withColumn("z", deviation / F.col("trailing_sd"))


def campaign_gap_days(current: DataFrame) -> DataFrame:
    """Days strictly inside a campaign's active span with no row, from consecutive active days."""
    w = Window.partitionBy(*CAMPAIGN).orderBy("spend_date")
    nxt = _dated(current).select(*CAMPAIGN, "spend_date", F.lead("spend_date").over(w).alias("_next"))
    gaps = nxt.where(F.datediff("_next", "spend_date") > 1)
    return gaps.select(*CAMPAIGN, F.explode(F.sequence(F.date_add("spend_date", 1), F.date_sub("_next", 1))).alias("gap_date"))


def _platform_days(daily: DataFrame) -> DataFrame:
    """Every calendar day of each platform's span (one row per platform and day)."""
    span = daily.groupBy("platform").agg(F.min("date_day").alias("lo"), F.max("date_day").alias("hi"))
    return span.select("platform", F.explode(F.sequence("lo", "hi")).alias("date_day"))


def channel_zero_spend_days(current: DataFrame) -> DataFrame:
    """Days of each platform's span whose summed spend is zero or absent."""
    daily = _dated(current).groupBy("platform", F.col("spend_date").alias("date_day")).agg(
        F.count("*").alias("rows"), F.sum("spend_usd").alias("spend")
    )
    days = _platform_days(daily).join(daily, ["platform", "date_day"], "left")
    return days.where(F.col("spend").isNull() | (F.col("spend") == 0)).select(
        "platform", "date_day", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def rolling_7day_channel_spend(current: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day totals, distinct campaigns and ratios per platform and day.

    Distinct campaigns over a sliding window are counted without a distinct
    aggregate: each campaign row covers the days ``[d, d + days)``, and only
    the part not already covered by the campaign's previous row is added, as
    a +1/-1 pair of events.  A running sum of events per platform then gives
    the number of campaigns with a row in each window.
    """
    dated = _dated(current)
    daily = dated.groupBy("platform", F.col("spend_date").alias("date_day")).agg(
        F.sum("spend_usd").alias("spend"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    w_campaign = Window.partitionBy(*CAMPAIGN).orderBy("spend_date")
    prev = F.lag("spend_date").over(w_campaign)
    covered = dated.select(
        "platform",
        F.when(prev.isNull(), F.col("spend_date")).otherwise(F.greatest("spend_date", F.date_add(prev, days))).alias("start"),
        F.date_add("spend_date", days).alias("stop"),
    )
    events = (
        covered.select("platform", F.col("start").alias("date_day"), F.lit(1).alias("delta"))
        .unionByName(covered.select("platform", F.col("stop").alias("date_day"), F.lit(-1).alias("delta")))
        .groupBy("platform", "date_day")
        .agg(F.sum("delta").alias("delta"))
    )
    grid = _platform_days(daily).join(daily, ["platform", "date_day"], "left").join(events, ["platform", "date_day"], "left")
    by_day = Window.partitionBy("platform").orderBy("date_day")
    trailing = by_day.rowsBetween(-(days - 1), 0)
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    rolled = grid.select(
        "platform",
        "date_day",
        F.coalesce(F.sum("spend").over(trailing), F.lit(0)).cast("decimal(16,2)").alias("spend_7d"),
        F.coalesce(F.sum("impressions").over(trailing), F.lit(0)).cast("bigint").alias("impressions_7d"),
        F.coalesce(F.sum("clicks").over(trailing), F.lit(0)).cast("bigint").alias("clicks_7d"),
        F.coalesce(F.sum("delta").over(running), F.lit(0)).cast("bigint").alias("active_campaigns_7d"),
    )
    return rolled.select("*", sum_ctr("clicks_7d", "impressions_7d").alias("ctr_7d"), sum_cpc("spend_7d", "clicks_7d").alias("cpc_7d"))


def approx_active_campaigns(current: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct campaigns per platform and day from mergeable HLL sketches."""
    return (
        _dated(current)
        .groupBy("platform", "spend_date")
        .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("campaign_id", lg_config_k))).cast("bigint").alias("active_campaigns_approx"))
    )


def cpc_percentiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of row CPC per platform and month.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy = 10000`` each answer is an input value within 0.01 % of the
    requested rank.
    """
    rows = _dated(current).where((F.col("clicks") > 0) & F.col("spend_usd").isNotNull())
    cpc = F.col("spend_usd").cast("double") / F.col("clicks")
    q = F.percentile_approx(cpc, [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy("platform", F.year("spend_date").cast("int").alias("year"), F.month("spend_date").cast("int").alias("month")).agg(
        F.count("*").cast("bigint").alias("n_rows"), q.alias("q")
    )
    return grouped.select("platform", "year", "month", "n_rows", F.col("q")[0].alias("p50_cpc"), F.col("q")[1].alias("p90_cpc"), F.col("q")[2].alias("p99_cpc"))


def spend_date_spine(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Every day from the least to the greatest non-null spend date of both feeds."""
    dates = meta_raw.select(F.col("date").alias("d")).unionByName(google_raw.select(F.col("report_date").alias("d")))
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))


def channel_spend_forecast(current: DataFrame, horizon_days: int = 28, lookback_weeks: int = 4) -> DataFrame:
    """Daily spend forecast per platform for the ``horizon_days`` after its last day.

    Seasonal average by weekday: each future day gets the mean spend of the
    same weekday over the platform's last ``lookback_weeks`` weeks (days
    without rows count as zero spend), with a band of 1.96 population
    standard deviations of those days.
    """
    daily = _dated(current).groupBy("platform", F.col("spend_date").alias("date_day")).agg(F.sum("spend_usd").alias("spend"))
    grid = _platform_days(daily).join(daily, ["platform", "date_day"], "left").withColumn("spend", F.coalesce("spend", F.lit(0)))
    last = daily.groupBy("platform").agg(F.max("date_day").alias("last_day"))
    lookback = lookback_weeks * 7
    recent = grid.join(last, "platform").where(F.col("date_day") > F.date_sub("last_day", lookback))
    by_weekday = recent.groupBy("platform", F.dayofweek("date_day").alias("weekday")).agg(
        F.avg("spend").alias("mean"), F.stddev_pop(F.col("spend").cast("double")).alias("sd"), F.count("*").cast("bigint").alias("basis_days")
    )
    future = last.select("platform", "last_day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_day"))
    future = future.withColumn("forecast_date", F.date_add("last_day", F.col("horizon_day")))
    joined = future.join(by_weekday, (future.platform == by_weekday.platform) & (F.dayofweek("forecast_date") == by_weekday.weekday)).drop(by_weekday.platform)
    band = F.lit(1.96) * F.col("sd")
    return joined.select(
        "platform",
        "forecast_date",
        F.col("horizon_day").cast("int"),
        F.col("mean").cast("decimal(14,2)").alias("forecast_spend_usd"),
        (F.col("mean").cast("double") - band).alias("lower_usd"),
        (F.col("mean").cast("double") + band).alias("upper_usd"),
        "basis_days",
    )

