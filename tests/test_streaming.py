"""Streaming jobs over deliveries landing as separate files, with restarts."""

import datetime as dt
import shutil

import pytest

from spendlake.operators.conform import move_load_time_last, spend_deliveries
from spendlake.operators.current import latest_delivery
from spendlake.operators.history import scd2_merge
from spendlake.sources.storage import Warehouse
from spendlake.streaming import customers as customer_stream
from spendlake.streaming import spend as spend_stream
from tests import feeds


def land(spark, folder, rows, schema, name):
    """Drop one delivery into a landing folder as a single Parquet file, as a producer would."""
    staging = folder.parent / f"staging-{folder.name}-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(staging))
    part = next(staging.glob("part-*.parquet"))
    folder.mkdir(exist_ok=True)
    shutil.copyfile(part, folder / name)


def meta_deliveries():
    base = feeds.clean_meta(days=6, campaigns=2)
    day = dt.date(2024, 1, 2)
    restated = [(day, "100", "Meta 0", 999, 99, 12345, "act_1", feeds.delivered(day, 80))]
    late_old = [(day, "101", "Meta 1", 1, 1, 1, "act_1", feeds.delivered(day, 5))]  # older than what is stored
    repeat = [base[0]]
    null_key = [(day, None, "x", 1, 1, 1, "act_1", feeds.delivered(day))]
    return [base[:6], base[6:], restated + late_old, repeat + null_key]


def test_upsert_and_totals_match_batch_after_restarts(spark, tmp_path):
    landing_meta, landing_google = tmp_path / "meta", tmp_path / "google"
    batches = meta_deliveries()
    google = feeds.clean_google(days=4, groups=1)
    land(spark, landing_google, google, feeds.GOOGLE, "g0.parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for i, rows in enumerate(batches):
        land(spark, landing_meta, rows, feeds.META, f"m{i}.parquet")
        store = spend_stream.upsert_current_spend(spark, str(landing_meta), str(landing_google), wh, with_totals=True, max_files_per_trigger=1)
    store = spend_stream.upsert_current_spend(spark, str(landing_meta), str(landing_google), wh, with_totals=True)  # nothing new
    meta_all = spark.createDataFrame([r for b in batches for r in b], feeds.META)
    expected = latest_delivery(spend_deliveries(meta_all, spark.createDataFrame(google, feeds.GOOGLE))).current
    assert sorted(map(tuple, store.current().collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    totals = {(r.platform, r.spend_date): (r.active_campaigns, r.total_spend_usd) for r in store.totals().collect()}
    want = {}
    for r in expected.collect():
        n, s = want.get((r.platform, r.spend_date), (0, 0))
        want[(r.platform, r.spend_date)] = (n + 1, s + r.spend_usd)
    assert totals == want


def test_stop_before_the_commit_loses_nothing(spark, tmp_path, monkeypatch):
    landing_meta, landing_google = tmp_path / "meta", tmp_path / "google"
    batches = meta_deliveries()
    google = feeds.clean_google(days=4, groups=1)
    land(spark, landing_google, google, feeds.GOOGLE, "g0.parquet")
    land(spark, landing_meta, batches[0] + batches[1], feeds.META, "m0.parquet")
    root = str(tmp_path / "wh")

    def run():
        return spend_stream.upsert_current_spend(spark, str(landing_meta), str(landing_google), Warehouse(spark, root), with_totals=True)

    before = sorted(map(tuple, run().current().collect()))
    land(spark, landing_meta, batches[2], feeds.META, "m1.parquet")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "commit", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    store = spend_stream.SpendStateStore(spark, Warehouse(spark, root), "spend_frontier_spend_upsert")
    assert sorted(map(tuple, store.current().collect())) == before
    meta_all = spark.createDataFrame([r for b in batches[:3] for r in b], feeds.META)
    expected = latest_delivery(spend_deliveries(meta_all, spark.createDataFrame(google, feeds.GOOGLE))).current
    assert sorted(map(tuple, run().current().collect())) == sorted(map(tuple, expected.collect()))


def test_a_late_row_rewrites_its_own_day(spark, tmp_path):
    store = spend_stream.SpendStateStore(spark, Warehouse(spark, str(tmp_path / "wh")))
    deliveries = spend_deliveries(spark.createDataFrame(feeds.clean_meta(days=9), feeds.META), spark.createDataFrame([], feeds.GOOGLE))
    store.merge(deliveries, 0, with_totals=True)
    late = [(dt.date(2024, 1, day), "100", "Meta 0", 7, clicks, 7, "act_1", dt.datetime(2024, 3, 1)) for day, clicks in ((2, 1), (3, 1), (8, 1), (8, 2))]
    late = spend_deliveries(spark.createDataFrame(late, feeds.META), spark.createDataFrame([], feeds.GOOGLE))
    store.merge(late, 1, with_totals=True)
    changed = store.wh.commits("silver", store.name)[-1]
    assert (changed.low, changed.high) == ("2024-01-02,2024-01-08", "2024-01-03,2024-01-08")
    wanted = latest_delivery(deliveries.unionByName(late))
    assert sorted(map(tuple, store.current().collect())) == sorted(map(tuple, wanted.current.collect()))
    assert sorted((row.spend_date.day, row.clicks) for row in store.conflicts().collect()) == [(8, 1), (8, 2)]
    assert store.totals().where("day(spend_date) = 8").first().active_campaigns == 2


def test_state_written_whole_after_many_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spend_stream, "MAX_PARTS", 2)
    deliveries = spend_deliveries(spark.createDataFrame(feeds.clean_meta(), feeds.META), spark.createDataFrame([], feeds.GOOGLE))
    store = spend_stream.SpendStateStore(spark, Warehouse(spark, str(tmp_path / "wh")))
    for i in range(5):
        store.merge(deliveries.where(f"day(spend_date) % 5 = {i}"), i, with_totals=True)
    assert [bool(c.ranged) for c in store.wh.commits("silver", store.name)] == [False, True, True, False, True, True, False]
    assert sorted(map(tuple, store.current().collect())) == sorted(map(tuple, latest_delivery(deliveries).current.collect()))
    assert store.totals().count() == 10


def test_ingest_is_exactly_once(spark, tmp_path):
    landing_meta, landing_google = tmp_path / "meta", tmp_path / "google"
    batches = meta_deliveries()
    land(spark, landing_google, feeds.clean_google(days=3, groups=1), feeds.GOOGLE, "g0.parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for i, rows in enumerate(batches[:2]):
        land(spark, landing_meta, rows, feeds.META, f"m{i}.parquet")
    spend_stream.ingest_spend(spark, str(landing_meta), str(landing_google), wh, max_files_per_trigger=1)
    for i, rows in enumerate(batches[2:], start=2):
        land(spark, landing_meta, rows, feeds.META, f"m{i}.parquet")
    out = spend_stream.ingest_spend(spark, str(landing_meta), str(landing_google), wh)
    assert out.count() == sum(len(b) for b in batches) + 3
    assert out.where("platform = 'meta'").count() == sum(len(b) for b in batches)


MARKERS = "loaded_at timestamp_ntz, completed_at timestamp_ntz"


def extract_time(day):
    return dt.datetime(2024, 2, day, 6)


def end_extract(spark, folder, *days):
    """Land the end markers of extracts, as their sender does after the last row."""
    rows = [(extract_time(day), extract_time(day) + dt.timedelta(hours=1)) for day in days]
    land(spark, folder, rows, MARKERS, f"ended-{'-'.join(map(str, days))}.parquet")


def replayed(spark, rows):
    history = scd2_merge(None, move_load_time_last(spark.createDataFrame(rows, feeds.CUSTOMERS))).history()
    return sorted(map(tuple, history.collect()), key=str)


def streamed(store):
    return sorted(map(tuple, store.history().collect()), key=str)


def test_customer_history_stream_equals_batch_replay(spark, tmp_path):
    landing, ends, wh = tmp_path / "customers", tmp_path / "ends", Warehouse(spark, str(tmp_path / "wh"))
    extracts = [
        feeds.extract(1),
        feeds.extract(2, {3: ("growth", "user3@example.test"), 4: ("free", "new4@example.test")}, drop={5}, extra=[9]),
        feeds.extract(3),
    ]
    for i, rows in enumerate(extracts):
        land(spark, landing, rows, feeds.CUSTOMERS, f"e{i}.parquet")
        end_extract(spark, ends, i + 1)
        store = customer_stream.apply_customer_extracts(spark, str(landing), str(ends), wh, max_files_per_trigger=1)
    everything = [row for rows in extracts for row in rows]
    assert store.late_rows() is None and streamed(store) == replayed(spark, everything)
    land(spark, landing, extracts[1], feeds.CUSTOMERS, "e1-again.parquet")  # an old extract delivered again
    store = customer_stream.apply_customer_extracts(spark, str(landing), str(ends), wh)
    assert store.late_rows().count() == len(extracts[1]) and streamed(store) == replayed(spark, everything)


def test_rows_wait_for_the_end_of_their_extract(spark, tmp_path):
    landing, ends = tmp_path / "customers", tmp_path / "ends"
    first, second, broken_off, last = feeds.extract(1), feeds.extract(2, {3: ("growth", "user3@example.test")}, drop={5}, extra=[9]), feeds.extract(3, drop={1}), feeds.extract(4)

    def run():
        return customer_stream.apply_customer_extracts(spark, str(landing), str(ends), Warehouse(spark, str(tmp_path / "wh")), max_files_per_trigger=1)

    land(spark, landing, first + second[:4], feeds.CUSTOMERS, "mixed.parquet")
    end_extract(spark, ends, 1)
    assert streamed(run()) == replayed(spark, first)
    land(spark, landing, second[4:] + broken_off[:3], feeds.CUSTOMERS, "rest.parquet")
    assert streamed(run()) == replayed(spark, first)
    end_extract(spark, ends, 2)
    assert streamed(run()) == replayed(spark, first + second)
    land(spark, landing, last, feeds.CUSTOMERS, "last.parquet")
    end_extract(spark, ends, 4)  # extract 3 was broken off: it has no marker
    assert streamed(run()) == replayed(spark, first + second + last)
    land(spark, landing, broken_off[3:], feeds.CUSTOMERS, "too-late.parquet")
    store = run()
    assert streamed(store) == replayed(spark, first + second + last) and store.late_rows() is None


def test_a_stop_before_an_extract_is_applied_loses_nothing(spark, tmp_path, monkeypatch):
    landing, ends, root = tmp_path / "customers", tmp_path / "ends", str(tmp_path / "wh")
    rows = feeds.extract(1) + feeds.extract(2, {3: ("growth", "user3@example.test")})
    land(spark, landing, rows, feeds.CUSTOMERS, "both.parquet")
    end_extract(spark, ends, 1, 2)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            customer_stream.apply_customer_extracts(spark, str(landing), str(ends), Warehouse(spark, root))
    store = customer_stream.apply_customer_extracts(spark, str(landing), str(ends), Warehouse(spark, root))
    assert streamed(store) == replayed(spark, rows)
