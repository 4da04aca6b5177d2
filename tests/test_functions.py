"""Column functions: keys, money, exact ratios, calendar, timestamp parsing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendlake.functions import (
    calendar_columns,
    date_spine,
    dollars_to_cents_decimal,
    iso_week_start,
    iso_year,
    parse_iso_timestamp,
    row_cpc,
    row_ctr,
    seconds_between,
    sum_cpc,
    sum_ctr,
    surrogate_key,
)


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame(
        [("meta", "120000000001", dt.date(2024, 1, 1)), ("google", "120000000001", dt.date(2024, 1, 1))],
        "platform string, campaign_id string, d date",
    )
    rows = df.select(surrogate_key("platform", "campaign_id").alias("k"), surrogate_key("platform", "campaign_id", "d").alias("s")).collect()
    assert rows[0].k == "09085c0da5140ee46c3b91775770e38c"
    assert rows[1].k == "6b632dff03a8f6ced080cf5c62664455"
    assert rows[0].s == "b5f59a5bc88b78215c2e8c577c7b7ff6"


def test_surrogate_key_null_parts_differ(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), (None, "a")], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert len(set(keys)) == 3 and all(keys)


def test_row_ratios_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, 128, Decimal("0.01"), 8), (1, 10, Decimal("-0.01"), 8), (None, 5, None, 3), (3, 0, Decimal("5.00"), 0), (2, -1, Decimal("1.00"), None), (5, 3, Decimal("2.50"), 3)],
        "c int, i int, s decimal(12,2), k int",
    )
    rows = df.select(row_ctr("c", "i").alias("ctr"), row_cpc("s", "k").alias("cpc"), sum_ctr("c", "i").alias("ctr2"), sum_cpc("s", "k").alias("cpc2")).collect()
    assert [(r.ctr, r.cpc) for r in rows] == [
        (Decimal("0.007813"), Decimal("0.0013")),
        (Decimal("0.100000"), Decimal("-0.0013")),
        (None, None),
        (Decimal("0"), Decimal("0")),
        (Decimal("0"), Decimal("0")),
        (Decimal("1.666667"), Decimal("0.8333")),
    ]
    assert [(r.ctr, r.cpc) for r in rows] == [(r.ctr2, r.cpc2) for r in rows]


def test_ratio_of_sums_not_mean_of_ratios(spark):
    df = spark.createDataFrame([(1, 10), (1, 1000)], "c int, i int")
    row = df.agg(F.sum("c").alias("c"), F.sum("i").alias("i")).select(sum_ctr("c", "i").alias("ctr")).first()
    assert row.ctr == Decimal("0.001980")


def test_dollars_round_shortest_text_half_away(spark):
    df = spark.createDataFrame([(1.005,), (-2.345,), (0.1,), (2.675,), (None,)], "x double")
    got = [r.d for r in df.select(dollars_to_cents_decimal("x").alias("d")).collect()]
    assert got == [Decimal("1.01"), Decimal("-2.35"), Decimal("0.10"), Decimal("2.68"), None]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),), (dt.date(2024, 12, 30),), (dt.date(2023, 12, 29),)], "d date")
    rows = df.select(*calendar_columns("d"), iso_year("d").alias("iy"), iso_week_start("d").alias("ws")).collect()
    assert (rows[0].day_of_week, rows[0].is_weekend) == (6, True)
    assert (rows[1].day_of_week, rows[1].is_weekend) == (0, True)
    assert (rows[2].year, rows[2].iso_week, rows[2].iy, rows[2].ws) == (2024, 1, 2025, dt.date(2024, 12, 30))
    assert (rows[3].iso_week, rows[3].iy) == (52, 2023)


def test_date_spine_bounds(spark):
    assert date_spine(spark, "2024-01-01", "2026-12-31").count() == 1096
    assert date_spine(spark, "2024-01-01", "2026-12-31", inclusive=False).count() == 1095


def test_parse_iso_timestamp(spark):
    df = spark.createDataFrame([("2024-02-01T06:00:00Z",), ("2024-02-01T06:00:00.25",), (None,)], "t string")
    got = [r.p for r in df.select(parse_iso_timestamp("t").alias("p")).collect()]
    assert got == [dt.datetime(2024, 2, 1, 6), dt.datetime(2024, 2, 1, 6, 0, 0, 250000), None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("2024-02-01 06:00:00",)], "t string").select(parse_iso_timestamp("t")).collect()
    lenient = spark.createDataFrame([("junk",)], "t string").select(parse_iso_timestamp("t", strict=False).alias("p")).first()
    assert lenient.p is None


def test_seconds_between_truncates_and_ignores_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 01:59:59.9", "2024-03-10 03:00:00")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        assert df.select(seconds_between("a", "b").alias("s")).first().s == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_active_campaigns_and_ratio_of_sums(spark):
    from spendlake.operators.star import active_campaigns, ratio_of_sums

    df = spark.createDataFrame([("d1", "k1", 1, 10), ("d1", "k1", 1, 1000), ("d1", "k2", 0, 0), ("d2", "k3", None, 0)], "d string, k string, c int, i int")
    assert {r.d: r.active_campaigns for r in active_campaigns(df, ["d"], "k").collect()} == {"d1": 2, "d2": 1}
    assert {r.d: r.ratio for r in ratio_of_sums(df, ["d"], "c", "i", 6).collect()} == {"d1": Decimal("0.001980"), "d2": Decimal("0")}


def test_fact_campaign_join_counts_each_name(spark):
    from spendlake.operators.star import join_fact_campaign

    fact = spark.createDataFrame([("k1", "meta", 10), ("k2", "google", 5)], "campaign_key string, platform string, clicks int")
    dim = spark.createDataFrame(
        [("k1", "1", "a", "meta"), ("k1", "1", "A", "meta"), ("k3", "3", "c", "meta")], "campaign_key string, campaign_id string, campaign_name string, platform string"
    )
    rows = sorted((r.campaign_key, r.campaign_name, r.clicks) for r in join_fact_campaign(fact, dim).collect())
    assert rows == [("k1", "A", 10), ("k1", "a", 10)]
