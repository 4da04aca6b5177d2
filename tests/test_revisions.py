"""The renewed channel mart over small made-up feeds."""

import datetime as dt
from pathlib import Path

from spendlake.operators.current import latest_delivery
from spendlake.operators.marts import daily_channel_performance
from spendlake.plans import revisions
from spendlake.plans.inputs import Inputs
from spendlake.sources.storage import Warehouse
from tests import feeds

RUNS = ("2024-01-08 12:00:00", "2024-01-20 12:00:00", "2024-01-21 12:00:00", "2024-01-22 12:00:00")
JAN_2, JAN_3, JAN_4 = (dt.date(2024, 1, day) for day in (2, 3, 4))


def folder(spark, path):
    """Made-up deliveries: one day restated, one left without an agreed row, one row before the calendar."""
    meta = feeds.clean_meta(days=5, campaigns=1) + [
        (JAN_2, "100", "Meta 0", 7, 1, 900, "act_1", dt.datetime(2024, 1, 20)),
        (JAN_3, "100", "Meta 0", 1, 1, 1, "act_1", dt.datetime(2024, 1, 20)),
        (JAN_3, "100", "Meta 0", 2, 1, 1, "act_1", dt.datetime(2024, 1, 20)),  # in conflict
        (dt.date(2023, 12, 30), "100", "Meta 0", 2, 1, 1, "act_1", dt.datetime(2024, 1, 21)),
        (JAN_3, "100", "Meta 0", 3, None, None, "act_1", dt.datetime(2024, 1, 22)),
        (JAN_4, "100", "Other name", 1003, 10, 521, "act_1", dt.datetime(2024, 1, 22)),  # same figures
    ]
    return feeds.write_folder(spark, path, meta=meta, google=feeds.clean_google(days=5, groups=1))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_run_renews_only_its_days(spark, tmp_path):
    inputs = Inputs(spark, folder(spark, tmp_path / "in"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    since = None
    for run_at in RUNS:
        revisions.renew_mart(inputs, wh, run_at, since)
        landed = inputs.deliveries().where(f"extracted_at <= timestamp_ntz'{run_at}'")
        assert rows(revisions.renewed_mart(wh, inputs.channel_mapping())) == rows(daily_channel_performance(latest_delivery(landed).current, inputs.channel_mapping()))
        since = run_at
    commits = wh.commits(revisions.LAYER, revisions.TABLE)
    assert [(c.low, c.high) for c in commits] == [(None, None), ("2024-01-02", "2024-01-03"), ("2024-01-03", "2024-01-04")]

    log = [r for r in rows(revisions.revision_log(wh)) if r[0] != dt.datetime(2024, 1, 8, 12)]
    assert [(r[0].day, r[1], r[3]) for r in log] == [(20, JAN_2, "changed"), (20, JAN_3, "gone"), (22, JAN_3, "new")]
    assert log[1][5] is None and log[1][4] == 1 and log[2][4:] == (None, 1, None, 3, None, None, None, None)


def test_a_stopped_run_leaves_neither_figures_nor_log(spark, tmp_path, monkeypatch):
    inputs = Inputs(spark, folder(spark, tmp_path / "in"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    revisions.renew_mart(inputs, wh, RUNS[0])
    before = rows(revisions.revision_log(wh))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(wh, "commit", stop)
        try:
            revisions.renew_mart(inputs, wh, RUNS[3], RUNS[0])
        except RuntimeError:
            pass
    again = Warehouse(spark, str(tmp_path / "wh"))
    assert rows(revisions.revision_log(again)) == before
    monkeypatch.setattr(revisions, "MAX_PARTS", 1)  # written whole after the run
    revisions.renew_mart(inputs, again, RUNS[3], RUNS[0])
    revisions.renew_mart(inputs, again, RUNS[3], RUNS[0])
    assert len(rows(revisions.revision_log(again))) == len(before) + 2
    assert len(list(Path(again.location(revisions.LAYER, revisions.TABLE)).glob("run=*/attempt=*"))) > 3
