"""Checks and reconciliations of the spend feeds, the fact and the mart.

Each function reads each table once: per-row rule results are built as an
array of labels and exploded, and group-level rules are partial
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.timestamps import ISO_DATETIME_PATTERN, seconds_between
from spendlake.operators.conform import GOOGLE, META, SpendFeed, conform_spend
from spendlake.operators.quality import check_accepted_values, load_profile
from spendlake.operators.star import CALENDAR_END, CALENDAR_START, campaign_key

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
SPEND_LIMIT_USD = 10**10  # decimal(12,2) holds less than ten billion dollars
SPEND_PLATFORMS = ("meta", "google")

# Raw source tests: columns of each feed that must never be null.
RAW_NOT_NULL = {"meta": ("campaign_id", "date", "spend_cents"), "google": ("ad_group_id", "report_date")}


def _labels(rules: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def _feeds(meta_raw: DataFrame, google_raw: DataFrame) -> list[tuple[SpendFeed, DataFrame]]:
    return [(META, meta_raw), (GOOGLE, google_raw)]


def null_key_spend_rows(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """One row per raw row and tested column that is null in it."""
    parts = []
    for feed, raw in _feeds(meta_raw, google_raw):
        failed = _labels([(c, F.col(c).isNull()) for c in RAW_NOT_NULL[feed.platform]])
        parts.append(
            raw.select(
                F.lit(feed.platform).alias("platform"),
                F.explode(failed).alias("failed_column"),
                F.col(feed.id_col).alias("campaign_id"),
                F.col(feed.date_col).alias("spend_date"),
                "extracted_at",
            )
        )
    return parts[0].unionByName(parts[1])


def raw_exact_duplicates(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Groups of raw rows identical in every column (nulls equal) with more than one copy."""
    parts = []
    for feed, raw in _feeds(meta_raw, google_raw):
        groups = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count("*").alias("copies")).where("copies > 1")
        parts.append(
            groups.select(
                F.lit(feed.platform).alias("platform"),
                F.col(feed.id_col).alias("campaign_id"),
                F.col(feed.date_col).alias("spend_date"),
                "extracted_at",
                F.col("copies").cast("bigint"),
            )
        )
    return parts[0].unionByName(parts[1])


def late_spend_rows(meta_raw: DataFrame, google_raw: DataFrame, limit_hours: int = 49) -> DataFrame:
    """Raw rows delivered more than ``limit_hours`` after their spend day ended."""
    parts = []
    for feed, raw in _feeds(meta_raw, google_raw):
        day_end = F.date_add(F.col(feed.date_col), 1).cast("timestamp_ntz")
        delay = seconds_between(day_end, "extracted_at")
        parts.append(
            raw.where(F.col(feed.date_col).isNotNull())
            .select(
                F.lit(feed.platform).alias("platform"),
                F.col(feed.id_col).alias("campaign_id"),
                F.col(feed.date_col).alias("spend_date"),
                "extracted_at",
                delay.cast("bigint").alias("delay_s"),
            )
            .where(F.col("delay_s") > limit_hours * 3600)
        )
    return parts[0].unionByName(parts[1])


SPEND_QUARANTINE_COLUMNS = ["platform", "campaign_id", "spend_date", "extracted_at", "impressions", "clicks", "spend_usd"]


def broken_spend_rules(start=CALENDAR_START, end=CALENDAR_END) -> Column:
    """Sorted names of the spend tests that a conformed row breaks."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    rules = [
        ("null_campaign_id", F.col("campaign_id").isNull()),
        ("null_spend_date", F.col("spend_date").isNull()),
        ("null_spend", F.col("spend_usd").isNull()),
        ("null_impressions", F.col("impressions").isNull()),
        ("null_clicks", F.col("clicks").isNull()),
        ("negative_spend", F.col("spend_usd") < 0),
        ("date_outside_calendar", F.col("spend_date").isNotNull() & ((F.col("spend_date") < first) | (F.col("spend_date") > last))),
    ]
    return F.array_sort(F.array_distinct(_labels(rules)))


def label_spend_rows(meta_raw: DataFrame, google_raw: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Conformed raw spend rows of both feeds with ``reasons``: the spend tests each breaks."""
    rows = conform_spend(meta_raw, META, with_extracted_at=True).unionByName(conform_spend(google_raw, GOOGLE, with_extracted_at=True))
    return rows.select(*SPEND_QUARANTINE_COLUMNS, "campaign_name", broken_spend_rules(start, end).alias("reasons"))


def quarantined_spend(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.size("reasons") > 0).select(*SPEND_QUARANTINE_COLUMNS, "reasons")


def clean_spend(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.size("reasons") == 0).select(*SPEND_QUARANTINE_COLUMNS, "campaign_name")


def spend_quarantine(meta_raw: DataFrame, google_raw: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> tuple[DataFrame, DataFrame]:
    """Split conformed raw spend rows into (quarantined with reasons, clean rows)."""
    labelled = label_spend_rows(meta_raw, google_raw, start, end)
    return quarantined_spend(labelled), clean_spend(labelled)


def _violations(df: DataFrame, feed: str, rules: list[tuple[str, Column, Column]]) -> DataFrame:
    failing = F.array_compact(F.array(*[F.when(cond, F.struct(F.lit(col).alias("column_name"), text.alias("value"))) for col, cond, text in rules]))
    return (
        df.select(F.explode(failing).alias("v"))
        .groupBy(F.lit(feed).alias("feed"), F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value"))
        .agg(F.count("*").cast("bigint").alias("n"))
    )


def cast_violations(meta_raw: DataFrame, google_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Feed values the strict conform casts would reject, counted per distinct value."""

    def out_of_int32(c: str):
        return (c, F.col(c).isNotNull() & ((F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX)), F.col(c).cast("string"))

    meta = _violations(
        meta_raw,
        "meta",
        [
            out_of_int32("impressions"),
            out_of_int32("clicks"),
            ("spend_cents", F.abs(F.col("spend_cents").cast("decimal(38,0)")) >= SPEND_LIMIT_USD * 100, F.col("spend_cents").cast("string")),
        ],
    )
    google = _violations(
        google_raw,
        "google",
        [
            out_of_int32("imps"),
            out_of_int32("clks"),
            ("cost_usd", F.abs(F.round("cost_usd", 2)) >= SPEND_LIMIT_USD, F.col("cost_usd").cast("string")),
        ],
    )
    ts = F.col("_loaded_at").cast("string")
    customers = _violations(customers_raw, "customers", [("_loaded_at", ts.isNotNull() & (~ts.rlike(ISO_DATETIME_PATTERN) | ts.try_cast("timestamp").isNull()), ts)])
    return meta.unionByName(google).unionByName(customers)


def cross_platform_id_collisions(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Ids used on both platforms, with each platform's campaign key and row count."""
    meta = meta_raw.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(F.count("*").cast("bigint").alias("meta_rows"))
    google = (
        google_raw.where(F.col("ad_group_id").isNotNull())
        .groupBy(F.col("ad_group_id").alias("campaign_id"))
        .agg(F.count("*").cast("bigint").alias("google_rows"))
    )
    both = meta.join(google, "campaign_id", "inner")
    return both.select(
        "campaign_id",
        campaign_key(F.lit("meta"), "campaign_id").alias("meta_campaign_key"),
        campaign_key(F.lit("google"), "campaign_id").alias("google_campaign_key"),
        "meta_rows",
        "google_rows",
    )


def campaign_renames(stg_spend: DataFrame) -> DataFrame:
    """Campaigns delivered under more than one exact name, names sorted by code point."""
    per_name = stg_spend.where(F.col("campaign_id").isNotNull()).groupBy("platform", "campaign_id", "campaign_name").agg(
        F.min("spend_date").alias("first"), F.max("spend_date").alias("last")
    )
    per_campaign = per_name.groupBy("platform", "campaign_id").agg(
        F.count("campaign_name").cast("bigint").alias("n_names"),
        F.sort_array(F.collect_list("campaign_name")).alias("names"),
        F.min("first").alias("first_seen_date"),
        F.max("last").alias("last_seen_date"),
    )
    return per_campaign.where(F.col("n_names") > 1)


def duplicate_spend_keys(fact: DataFrame) -> DataFrame:
    """Spend keys occurring in more than one fact row.

    Platform and date are part of what the key hashes, so grouping on all
    three gives the same groups and keeps the aggregation hash-based.
    """
    return fact.groupBy("spend_key", "platform", "date_key").agg(F.count("*").cast("bigint").alias("n")).where("n > 1")


def orphan_spend_facts(fact: DataFrame, dates: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Fact rows whose non-null date or campaign key has no dimension row."""
    cols = ["relation", "spend_key", "date_key", "platform"]
    no_date = fact.where(F.col("date_key").isNotNull()).join(F.broadcast(dates.select("date_key")), "date_key", "left_anti")
    keys = campaigns.select("campaign_key").distinct()
    no_campaign = fact.where(F.col("campaign_key").isNotNull()).join(keys, "campaign_key", "left_anti")
    return no_date.withColumn("relation", F.lit("date_key")).select(*cols).unionByName(
        no_campaign.withColumn("relation", F.lit("campaign_key")).select(*cols)
    )


def negative_spend_facts(fact: DataFrame) -> DataFrame:
    """The warehouse's custom test: fact rows with negative spend."""
    return fact.where(F.col("spend_usd") < 0).select("spend_key", "spend_usd")


def invalid_accepted_values(stg_spend: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Values outside the accepted platform and plan tier lists, one row per value."""
    from spendlake.operators.customers import VALID_TIERS

    spend = check_accepted_values(stg_spend, "platform", SPEND_PLATFORMS)
    tiers = check_accepted_values(stg_customers, "plan_tier", VALID_TIERS)
    return spend.select(F.lit("stg_spend").alias("table_name"), F.lit("platform").alias("column_name"), "value", "n").unionByName(
        tiers.select(F.lit("stg_customers").alias("table_name"), F.lit("plan_tier").alias("column_name"), "value", "n")
    )


def feed_load_profile(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Rows and distinct non-null campaign or ad group ids of each spend feed."""
    parts = [load_profile(raw, feed.id_col).select(F.lit(feed.platform).alias("feed"), "num_rows", "num_keys") for feed, raw in _feeds(meta_raw, google_raw)]
    return parts[0].unionByName(parts[1])


def spend_reconciliation(
    spark: SparkSession, stg_spend: DataFrame, fact: DataFrame, current: DataFrame, mart: DataFrame, start=CALENDAR_START, end=CALENDAR_END
) -> DataFrame:
    """Rows and spend per platform at each layer, and fact rows the calendar drops."""
    money = "decimal(18,2)"
    in_calendar = F.col("date_key").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    raw = stg_spend.groupBy("platform").agg(F.count("*").alias("raw_rows"), F.sum("spend_usd").alias("raw_spend_usd"))
    facts = fact.groupBy("platform").agg(
        F.count("*").alias("fact_rows"),
        F.sum("spend_usd").alias("fact_spend_usd"),
        F.count_if(~F.coalesce(in_calendar, F.lit(False))).alias("calendar_dropped_rows"),
    )
    cur = current.groupBy("platform").agg(F.count("*").alias("current_rows"), F.sum("spend_usd").alias("current_spend_usd"))
    marts = mart.groupBy("platform").agg(F.sum("total_spend_usd").alias("mart_spend_usd"))
    base = spark.createDataFrame([(p,) for p in SPEND_PLATFORMS], "platform string")
    out = base
    for part in (raw, facts, cur, marts):
        out = out.join(part, "platform", "left")

    def zero(c: str, t: str = "bigint"):
        return F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c)

    return out.select(
        "platform",
        zero("raw_rows"),
        zero("raw_spend_usd", money),
        zero("fact_rows"),
        zero("fact_spend_usd", money),
        zero("current_rows"),
        zero("current_spend_usd", money),
        zero("mart_spend_usd", money),
        zero("calendar_dropped_rows"),
    )


def account_delivery_freshness(meta_raw: DataFrame, as_of, warn_hours: int = 25, error_hours: int = 49) -> DataFrame:
    """Newest delivery per advertiser account of the Meta feed, graded like the spend source.

    One account can deliver late while the feed as a whole looks fresh; this
    report shows each account's rows, campaigns, last spend day and newest
    delivery, with its age at ``as_of`` graded pass, warn or error.  One
    partial aggregation per account, so an account holding a large share of
    the rows costs no more than a small one.
    """
    from spendlake.functions.timestamps import to_ntz

    per_account = meta_raw.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_distinct("campaign_id").cast("bigint").alias("campaigns"),
        F.max("date").alias("last_spend_date"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    age = seconds_between("last_extracted_at", to_ntz(as_of))
    return per_account.select(
        "account_id",
        "rows",
        "campaigns",
        "last_spend_date",
        "last_extracted_at",
        age.alias("age_s"),
        F.when(age > error_hours * 3600, "error").when(age > warn_hours * 3600, "warn").otherwise("pass").alias("status"),
    )
