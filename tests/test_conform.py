"""Conform casts, CSV readers and raw load stamps."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from spendlake.operators import conform
from spendlake.sources.csv import csv_scan_inferred, csv_scan_typed

META_SCHEMA = "date date, campaign_id string, campaign_name string, impressions bigint, clicks bigint, spend_cents bigint, account_id string, extracted_at timestamp_ntz"
GOOGLE_SCHEMA = "report_date date, ad_group_id string, ad_group_name string, imps bigint, clks bigint, cost_usd double, extracted_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 2, 6, 47)


def meta_rows(spark, rows):
    return spark.createDataFrame(rows, META_SCHEMA)


def test_conform_meta_shape_and_values(spark):
    raw = meta_rows(spark, [(dt.date(2024, 1, 1), "1", "Name, with comma", 10, 2, 1234, "act_1", T0), (None, None, "n", 0, None, None, "act_1", T0)])
    out = conform.conform_meta_spend(raw, "2025-01-01 06:00:00").collect()
    assert list(out[0].asDict()) == conform.SPEND_COLUMNS
    assert out[0].spend_usd == Decimal("12.34") and out[0].platform == "meta"
    assert out[0]._bronze_loaded_at == dt.datetime(2025, 1, 1, 6)
    assert out[1].spend_usd is None and out[1].clicks is None and out[1].spend_date is None


def test_conform_counter_overflow_fails(spark):
    raw = meta_rows(spark, [(dt.date(2024, 1, 1), "1", "n", 3_000_000_000, 2, 1, "act_1", T0)])
    with pytest.raises(PySparkException):
        conform.conform_meta_spend(raw, "2025-01-01 06:00:00").collect()


def test_conform_google_rounds_cost(spark):
    raw = spark.createDataFrame([(dt.date(2024, 1, 1), "9", "g", 5, 1, 1.005, T0), (dt.date(2024, 1, 1), "9", "g", 5, 1, -2.345, T0)], GOOGLE_SCHEMA)
    out = conform.conform_google_spend(raw, "2025-01-01 06:00:00").collect()
    assert [r.spend_usd for r in out] == [Decimal("1.01"), Decimal("-2.35")]
    assert {r.platform for r in out} == {"google"}


def test_stamp_load_time_replaces_and_moves_last(spark):
    raw = meta_rows(spark, [(dt.date(2024, 1, 1), "1", "n", 1, 1, 1, "a", T0)])
    stamped = conform.stamp_load_time(conform.stamp_load_time(raw, "2025-01-01 06:00:00"), "2025-01-02 06:00:00")
    assert stamped.columns[-1] == "_loaded_at" and stamped.columns.count("_loaded_at") == 1
    assert stamped.first()._loaded_at == dt.datetime(2025, 1, 2, 6)


def test_move_load_time_last_parses_and_rejects(spark):
    raw = spark.createDataFrame([(1, "2024-02-01T06:00:00Z", "x")], "customer_id bigint, _loaded_at string, email string")
    out = conform.move_load_time_last(raw)
    assert out.columns == ["customer_id", "email", "_loaded_at"]
    assert out.first()._loaded_at == dt.datetime(2024, 2, 1, 6)
    bad = spark.createDataFrame([(1, "yesterday", "x")], "customer_id bigint, _loaded_at string, email string")
    with pytest.raises(PySparkException):
        conform.move_load_time_last(bad).collect()


def write_text(path, text):
    path.write_text(text, encoding="utf-8")


def test_csv_inferred_reads_quotes_and_types(spark, tmp_path):
    folder = tmp_path / "meta"
    folder.mkdir()
    # Made-up feed rows with quoting edge cases.
    write_text(
        folder / "part-0.csv",
        'date,campaign_id,campaign_name,impressions,clicks,spend_cents,account_id,extracted_at\n'
        '2024-01-01,120000000001,"Brand, ""Q1"" 🚀",100,5,250,act_1,2024-01-02T06:47:00\n'
        '2024-01-02,120000000002,"two\nlines",,3,-40,act_2,2024-01-03T06:47:00\n'
        '2024-01-03,120000000003,"  padded  ",1,0,0,act_3,2024-01-04T06:47:00\n',
    )
    df = csv_scan_inferred(spark, str(folder))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["date", "bigint", "string", "bigint", "bigint", "bigint", "string", "timestamp_ntz"]
    rows = sorted(df.collect(), key=lambda r: r.date)
    assert rows[0].campaign_name == 'Brand, "Q1" 🚀' and rows[0].campaign_id == 120000000001
    assert rows[1].campaign_name == "two\nlines" and rows[1].impressions is None
    assert rows[2].campaign_name == "  padded  "
    assert rows[0].extracted_at == dt.datetime(2024, 1, 2, 6, 47)


def test_csv_typed_binds_by_name_and_fails_on_bad_values(spark, tmp_path):
    schema = T.StructType(
        [T.StructField("report_date", T.DateType()), T.StructField("ad_group_id", T.StringType()), T.StructField("cost_usd", T.DoubleType())]
    )
    folder = tmp_path / "google"
    folder.mkdir()
    write_text(folder / "a.csv", "cost_usd,ad_group_id,report_date\n1.5,007,2024-01-01\n,008,2024-01-02\n")
    rows = sorted(csv_scan_typed(spark, str(folder), schema).collect(), key=lambda r: r.ad_group_id)
    assert rows[0] == (dt.date(2024, 1, 1), "007", 1.5) and rows[1].cost_usd is None
    bad = tmp_path / "bad"
    bad.mkdir()
    write_text(bad / "a.csv", "cost_usd,ad_group_id,report_date\nabc,1,2024-01-01\n")
    with pytest.raises(PySparkException):
        csv_scan_typed(spark, str(bad), schema).collect()
    with pytest.raises(PySparkException):
        csv_scan_typed(spark, str(tmp_path / "missing"), schema)


def test_seed_lookup_load_keeps_text(spark, tmp_path):
    from spendlake.sources.csv import seed_lookup_load

    seed = tmp_path / "seed"
    seed.mkdir()
    write_text(seed / "channel_mapping.csv", "platform,channel_name,channel_group\nmeta,Meta Ads ,Paid Social\nbing,Microsoft,Paid Search\n")
    assert sorted(map(tuple, seed_lookup_load(spark, str(seed)).collect())) == [("bing", "Microsoft", "Paid Search"), ("meta", "Meta Ads ", "Paid Social")]
