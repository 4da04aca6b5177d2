"""The daily refresh: check-gated builds, idempotent repeats, restarts and partition refresh."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from spendlake.operators import history, star
from spendlake.plans import jobs
from spendlake.plans.inputs import Inputs
from spendlake.plans.warehouse import RELATIONS, WarehouseBuild
from spendlake.session import require_shared
from spendlake.sources.csv import csv_scan_typed
from tests import feeds


def report(df):
    return {r.relation: (r.rows, r.failures, r.status) for r in df.collect()}


def test_clean_inputs_pass_every_check(spark, tmp_path, fresh_warehouse):
    folder = feeds.write_folder(spark, tmp_path / "in")
    got = report(WarehouseBuild(Inputs(spark, folder)).refresh())
    assert set(got) == {r.name for r in RELATIONS}
    assert {v[2] for v in got.values()} == {"pass"}
    assert got["stg_spend"][0] == 50 and got["fct_daily_spend"][0] == 50 and got["dim_date"][0] == 1096
    assert got["agg_channel_performance"][0] == 20 and got["snap_customers"][0] == 9
    # A repeat over unchanged feeds gives the same tables.
    again = report(WarehouseBuild(Inputs(spark, folder)).refresh())
    assert again == got
    quality = {(r.table_name, r.column_name, r.check): r.status for r in jobs.data_quality_report(spark, folder).collect()}
    assert len(quality) == 36 and set(quality.values()) == {"pass"}


def test_failed_check_skips_dependants(spark, tmp_path, fresh_warehouse):
    meta = feeds.clean_meta()
    day = dt.date(2024, 1, 5)
    meta.append((day, "100", "META 0 ", 5, 1, 100, "act_1", feeds.delivered(day)))  # a renamed campaign
    folder = feeds.write_folder(spark, tmp_path / "in", meta=meta)
    got = report(WarehouseBuild(Inputs(spark, folder)).refresh())
    assert got["dim_campaign"][2] == "fail" and got["dim_campaign"][1] >= 1
    assert got["agg_channel_performance"] == (None, None, "skipped")
    assert got["fct_daily_spend"][2] == "fail"  # the repeated campaign-day duplicates a spend key


def test_restart_after_stop_matches_uninterrupted_run(spark, tmp_path, fresh_warehouse):
    folder = feeds.write_folder(spark, tmp_path / "in")
    inputs = Inputs(spark, folder)
    WarehouseBuild(inputs).refresh(stop_after="stg_customers")
    # Leftover of a write interrupted mid-way: an uncommitted version folder.
    partial = inputs.warehouse.version_path("gold", "fct_daily_spend", WarehouseBuild(inputs).run_id)
    os.makedirs(partial, exist_ok=True)
    with open(os.path.join(partial, "part-00000-partial.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    resumed = report(WarehouseBuild(Inputs(spark, folder), resume=True).refresh())
    spark.conf.set("spark.spendlake.warehouse.dir", str(tmp_path / "other"))
    uninterrupted = report(WarehouseBuild(Inputs(spark, folder)).refresh())
    assert resumed == uninterrupted
    assert WarehouseBuild(Inputs(spark, folder)).relation("fct_daily_spend").count() == 50


@pytest.mark.parametrize("stop_after", [None, "raw.google_ads_spend"])
def test_restart_reuses_only_what_its_own_refresh_stored(spark, tmp_path, fresh_warehouse, stop_after):
    folder = feeds.write_folder(spark, tmp_path / "in", meta=feeds.clean_meta(days=5, campaigns=2))
    WarehouseBuild(Inputs(spark, folder)).refresh(stop_after=stop_after)
    jobs.raw_meta_load(spark, folder)  # another job stores the table under the same run
    grown = feeds.write_folder(spark, tmp_path / "in", meta=feeds.clean_meta(days=9, campaigns=2))
    resumed = report(jobs.warehouse_refresh_restart(spark, grown))
    assert resumed["raw.meta_ads_spend"][0] == 18
    spark.conf.set("spark.spendlake.warehouse.dir", str(tmp_path / "other"))
    assert resumed == report(jobs.daily_warehouse_refresh(spark, grown))


def test_later_runs_apply_new_extracts_once(spark, tmp_path, fresh_warehouse):
    e1, e2 = feeds.extract(1), feeds.extract(2, {3: ("growth", "user3@example.test")}, drop={5}, extra=[9])
    e3 = feeds.extract(3)
    folder = feeds.write_folder(spark, tmp_path / "in", customers=e1 + e2)
    WarehouseBuild(Inputs(spark, folder, as_of="2024-02-02 07:00:00")).refresh()
    feeds.write_folder(spark, tmp_path / "in", customers=e1 + e2 + e3)
    later = WarehouseBuild(Inputs(spark, folder, as_of="2024-02-03 07:00:00"))
    later.refresh()
    stored = sorted(map(tuple, later.relation("snap_customers").collect()), key=str)
    replay = history.scd2_merge(None, Inputs(spark, folder).raw_customers()).history()
    assert stored == sorted(map(tuple, replay.collect()), key=str)
    stg = sorted(map(tuple, later.relation("stg_customers").collect()), key=str)
    direct = history.incremental_upsert(None, Inputs(spark, folder).bronze_customers().drop("_bronze_loaded_at"))
    assert stg == sorted(map(tuple, direct.collect()), key=str)


def test_partition_refresh_laws(spark, tmp_path, fresh_warehouse):
    folder = feeds.write_folder(spark, tmp_path / "in")
    build = WarehouseBuild(Inputs(spark, folder))
    fact = sorted(map(tuple, build.relation("fct_daily_spend").collect()), key=str)
    run = build.wh.latest_run("gold", "fct_daily_spend")
    root = build.wh.version_path("gold", "fct_daily_spend", run)

    def files(day):
        d = os.path.join(root, f"date_key={day}")
        return {f: os.path.getmtime(os.path.join(d, f)) for f in os.listdir(d)}

    outside = files("2024-01-09")
    once = sorted(map(tuple, build.refresh_fact_partitions("2024-01-03", "2024-01-05").collect()), key=str)
    twice = sorted(map(tuple, build.refresh_fact_partitions("2024-01-03", "2024-01-05").collect()), key=str)
    assert once == fact and twice == fact
    assert files("2024-01-09") == outside


def test_raw_loads_report_profiles(spark, tmp_path, fresh_warehouse):
    folder = feeds.write_folder(spark, tmp_path / "in")
    build = WarehouseBuild(Inputs(spark, folder))
    build.relation("raw.meta_ads_spend")
    build.relation("raw.customers")
    assert tuple(build.load_report("raw.meta_ads_spend").first()) == (30, 3)
    tiers = {r.plan_tier: r.n for r in build.load_report("raw.customers").collect()}
    assert tiers == {"free": 4, "starter": 4, "growth": 5, "enterprise": 3}


def test_partition_refresh_takes_new_staged_days(spark, tmp_path, fresh_warehouse):
    folder = feeds.write_folder(spark, tmp_path / "in")
    WarehouseBuild(Inputs(spark, folder, as_of="2024-02-01 00:00:00")).relation("fct_daily_spend")
    meta = [r for r in feeds.clean_meta() if r[0] != dt.date(2024, 1, 4)]  # the 4th vanishes
    meta = [r[:5] + (r[5] + 1,) + r[6:] if r[0] == dt.date(2024, 1, 3) else r for r in meta]  # the 3rd is restated
    google = [r for r in feeds.clean_google() if r[0] != dt.date(2024, 1, 4)]
    feeds.write_folder(spark, tmp_path / "in", meta=meta, google=google)
    build = WarehouseBuild(Inputs(spark, folder, as_of="2024-02-02 00:00:00"))
    run = build.wh.latest_run("gold", "fct_daily_spend")
    root = build.wh.version_path("gold", "fct_daily_spend", run)
    before = {f: os.path.getmtime(os.path.join(root, "date_key=2024-01-09", f)) for f in os.listdir(os.path.join(root, "date_key=2024-01-09"))}
    out = build.refresh_fact_partitions("2024-01-03", "2024-01-05")
    days = {r.date_key for r in out.collect()}
    assert dt.date(2024, 1, 4) not in days and len(days) == 9
    spend = {(r.platform, r.date_key): r.spend_usd for r in out.where("date_key = '2024-01-03'").collect()}
    assert spend[("meta", dt.date(2024, 1, 3))] == Decimal("5.15")
    after = {f: os.path.getmtime(os.path.join(root, "date_key=2024-01-09", f)) for f in os.listdir(os.path.join(root, "date_key=2024-01-09"))}
    assert after == before
    assert build.wh.latest_run("gold", "fct_daily_spend") == run  # refreshed in place, no new full build


def test_history_of_dirty_extracts_is_well_formed(spark, data_root, fresh_warehouse):
    folder = f"{data_root}/odd"
    built = WarehouseBuild(Inputs(spark, folder)).relation("snap_customers")
    assert history.snapshot_integrity(built).count() == 0
    assert built.where("valid_to is null").groupBy("customer_id").count().where("count != 1").count() == 0


def test_mart_totals_equal_fact_totals(spark, tmp_path, fresh_warehouse):
    from pyspark.sql import functions as F

    folder = feeds.write_folder(spark, tmp_path / "in")
    build = WarehouseBuild(Inputs(spark, folder))
    fact = build.relation("fct_daily_spend").agg(F.sum("spend_usd"), F.sum("clicks"), F.sum("impressions")).first()
    mart = build.relation("agg_channel_performance").agg(F.sum("total_spend_usd"), F.sum("total_clicks"), F.sum("total_impressions")).first()
    assert tuple(fact) == tuple(mart)


def test_jobs_read_the_feeds_as_they_are_now(spark, tmp_path, fresh_warehouse):
    folder = feeds.write_folder(spark, tmp_path / "in")
    loads = [jobs.raw_meta_load, jobs.bronze_meta_spend, jobs.stg_spend, jobs.fct_daily_spend, jobs.spend_latest_delivery]
    before = [load(spark, folder).count() for load in loads]
    day = dt.date(2024, 1, 20)
    feeds.write_folder(spark, tmp_path / "in", meta=[*feeds.clean_meta(), (day, "100", "Meta 0", 5, 1, 100, "act_1", feeds.delivered(day))])
    assert [load(spark, folder).count() for load in loads] == [n + 1 for n in before]


def test_later_extracts_reach_the_customer_jobs(spark, tmp_path, fresh_warehouse):
    first = feeds.extract(1)
    folder = feeds.write_folder(spark, tmp_path / "in", customers=first)
    before = jobs.snap_customers(spark, folder).count()
    feeds.write_folder(spark, tmp_path / "in", customers=first + feeds.extract(2, {3: ("growth", "user3@example.test")}))
    assert jobs.snap_customers(spark, folder).count() == before + 1


def test_jobs_run_side_by_side(spark, tmp_path, fresh_warehouse):
    folder = feeds.write_folder(spark, tmp_path / "in")
    names = [jobs.top_campaigns_by_spend, jobs.campaign_gap_days, jobs.snap_customers, jobs.fct_daily_spend, jobs.campaign_daily_change, jobs.dim_campaign]

    def rows(job):
        return sorted(map(str, job(spark, folder).collect()))

    with ThreadPoolExecutor(6) as pool:
        together = list(pool.map(rows, names))
    assert together == [rows(job) for job in names]


def test_a_stop_before_the_commit_leaves_the_fact_alone(spark, tmp_path, fresh_warehouse, monkeypatch):
    folder = feeds.write_folder(spark, tmp_path / "in")
    fact = sorted(map(str, jobs.fct_daily_spend(spark, folder).collect()))
    build = WarehouseBuild(Inputs(spark, folder))
    build.relation("stg_spend")

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(build.wh, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        build.refresh_fact_partitions("2024-01-03", "2024-01-05")
    stored = Inputs(spark, folder).warehouse.read("gold", "fct_daily_spend", columns=star.FACT_COLUMNS)
    assert sorted(map(str, stored.collect())) == fact


def test_a_cluster_needs_shared_storage():
    require_shared("/data/warehouse", "local[4]")
    require_shared("s3a://bucket/warehouse", "yarn")
    require_shared("/data/warehouse", "yarn", "hdfs://name")
    with pytest.raises(ValueError):
        require_shared("file:/data/warehouse", "yarn")


def test_typed_csv_binds_each_file_by_its_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("imps,clks\n700,7\n")
    (tmp_path / "b.csv").write_text("clks,imps\n7,700\n")
    rows = csv_scan_typed(spark, str(tmp_path), StructType([StructField("imps", LongType()), StructField("clks", LongType())])).collect()
    assert [tuple(row) for row in rows] == [(700, 7), (700, 7)]


def test_impossible_dates_are_cast_violations(spark, tmp_path):
    late = [(*row[:5], "2024-13-45T00:00:00Z", *row[6:]) if i == 0 else row for i, row in enumerate(feeds.extract(1))]
    folder = feeds.write_folder(spark, tmp_path / "in", customers=late)
    assert [(row.column_name, row.value, row.n) for row in jobs.cast_violations(spark, folder).collect()] == [("_loaded_at", "2024-13-45T00:00:00Z", 1)]
