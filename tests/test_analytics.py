"""Time-series reports against brute-force pandas versions over small made-up spend."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from spendlake.operators import analytics, customers, marts

SCHEMA = "platform string, campaign_id string, spend_date date, campaign_name string, impressions int, clicks int, spend_usd decimal(12,2), extracted_at timestamp_ntz"
D0 = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def current_rows():
    rnd = random.Random(7)
    rows = []
    for platform in ("meta", "google"):
        for cid in range(12):
            for day in range(70):
                if rnd.random() < 0.55:
                    spend = None if rnd.random() < 0.05 else Decimal(rnd.randint(-100, 20000)) / 100
                    if cid == 3 and day == 60:
                        spend = Decimal("99999.00")  # made-up spike
                    rows.append((platform, str(cid), D0 + dt.timedelta(days=day), f"c{cid}", rnd.randint(0, 500), rnd.choice([None, 0, rnd.randint(1, 40)]), spend, dt.datetime(2024, 3, 20)))
    return rows


@pytest.fixture(scope="module")
def current(spark, current_rows):
    return spark.createDataFrame(current_rows, SCHEMA)


def _pdf(rows):
    return pd.DataFrame(rows, columns=["platform", "campaign_id", "spend_date", "campaign_name", "impressions", "clicks", "spend_usd", "extracted_at"])


def _ratio(n, d, places):
    if d is None or d <= 0:
        return Decimal(0).quantize(Decimal(1).scaleb(-places))
    if n is None:
        return None
    return (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_rolling_7day_against_brute_force(current, current_rows):
    got = {(r.platform, r.date_day): r for r in analytics.rolling_7day_channel_spend(current).collect()}
    pdf = _pdf(current_rows)
    expected_rows = 0
    for platform, part in pdf.groupby("platform"):
        lo, hi = part.spend_date.min(), part.spend_date.max()
        day = lo
        while day <= hi:
            win = part[(part.spend_date <= day) & (part.spend_date > day - dt.timedelta(days=7))]
            spend = sum((s for s in win.spend_usd if s is not None), Decimal(0))
            clicks = int(sum(c for c in win.clicks if c is not None and c == c))
            imps = int(win.impressions.sum())
            r = got[(platform, day)]
            assert (r.spend_7d, r.impressions_7d, r.clicks_7d, r.active_campaigns_7d) == (spend, imps, clicks, win.campaign_id.nunique())
            assert r.ctr_7d == _ratio(clicks, imps, 6) and r.cpc_7d == _ratio(spend, clicks, 4)
            expected_rows += 1
            day += dt.timedelta(days=1)
    assert expected_rows == len(got)


def test_anomalies_against_brute_force(current, current_rows):
    got = {(r.platform, r.campaign_id, r.spend_date): r for r in analytics.campaign_spend_anomalies(current).collect()}
    pdf = _pdf([r for r in current_rows if r[6] is not None])
    want = {}
    for (platform, cid), part in pdf.groupby(["platform", "campaign_id"]):
        for row in part.itertuples():
            base = part[(part.spend_date < row.spend_date) & (part.spend_date >= row.spend_date - dt.timedelta(days=28))]
            if len(base) < 7:
                continue
            vals = base.spend_usd.astype(float)
            mean, sd = vals.mean(), vals.std(ddof=0)
            if sd > 0 and abs(float(row.spend_usd) - mean) > 3 * sd:
                want[(platform, cid, row.spend_date)] = (float(row.spend_usd) - mean) / sd
    assert set(got) == set(want) and want
    for k, z in want.items():
        assert got[k].z == pytest.approx(z, rel=1e-9)


def test_gap_and_zero_days(current, current_rows):
    gaps = {(r.platform, r.campaign_id, r.gap_date) for r in analytics.campaign_gap_days(current).collect()}
    pdf = _pdf(current_rows)
    want = set()
    for (platform, cid), part in pdf.groupby(["platform", "campaign_id"]):
        have = set(part.spend_date)
        d = min(have) + dt.timedelta(days=1)
        while d < max(have):
            if d not in have:
                want.add((platform, cid, d))
            d += dt.timedelta(days=1)
    assert gaps == want


def test_top_campaigns_ties_and_limits(spark):
    rows = [("meta", str(c), D0, "n", 1, 1, Decimal(s), dt.datetime(2024, 1, 2)) for c, s in [(11, "5"), (2, "5"), (3, "-1"), (4, "7")] + [(100 + i, "1") for i in range(12)]]
    rows.append(("meta", "999", D0, "n", 1, 1, None, dt.datetime(2024, 1, 2)))
    top = [(r.rank, r.campaign_id, r.total_spend_usd) for r in marts.top_campaigns_by_spend(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()]
    assert top[:3] == [(1, "4", Decimal("7.00")), (2, "11", Decimal("5.00")), (3, "2", Decimal("5.00"))]
    assert len(top) == 10 and "999" not in {c for _, c, _ in top}


def test_percentiles_rank_bound_on_large_groups(spark):
    # Made-up rows: 2 platforms x 2 months x 1,500 campaign-days each.
    rnd = random.Random(11)
    rows = []
    for platform in ("meta", "google"):
        for month in (1, 2):
            for i in range(1500):
                d = dt.date(2024, month, 1 + i % 28)
                rows.append((platform, str(i), d, "c", 100, rnd.randint(1, 50), Decimal(rnd.randint(-50, 90000)) / 100, dt.datetime(2024, 3, 1)))
    got = analytics.cpc_percentiles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4
    for r in got:
        values = sorted(float(sp) / c for p, _, d, _, _, c, sp, _ in rows if p == r.platform and d.month == r.month)
        n = len(values)
        assert r.n_rows == n
        for q, value in ((0.5, r.p50_cpc), (0.9, r.p90_cpc), (0.99, r.p99_cpc)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(k / n - q) <= 0.01 + 1e-12 for k in ranks)


def test_percentiles_small_groups_are_nearest_rank(current, current_rows):
    pdf = _pdf([r for r in current_rows if r[5] is not None and r[5] > 0 and r[6] is not None])
    pdf["cpc"] = [float(s) / c for s, c in zip(pdf.spend_usd, pdf.clicks)]
    pdf["ym"] = [(d.year, d.month) for d in pdf.spend_date]
    for r in analytics.cpc_percentiles(current).collect():
        values = sorted(pdf[(pdf.platform == r.platform) & (pdf.ym == (r.year, r.month))].cpc)
        assert r.n_rows == len(values)
        for q, got in ((0.5, r.p50_cpc), (0.9, r.p90_cpc), (0.99, r.p99_cpc)):
            # smallest value whose cumulative share of rows reaches q
            k = next(i for i in range(1, len(values) + 1) if i / len(values) >= q - 1e-12)
            assert got == values[k - 1]


def test_approx_distinct_within_tolerance(spark, current, current_rows):
    approx = {(r.platform, r.spend_date): r.active_campaigns_approx for r in analytics.approx_active_campaigns(current).collect()}
    exact = _pdf(current_rows).groupby(["platform", "spend_date"]).campaign_id.nunique().to_dict()
    assert approx == exact  # every group is small, so the sketch must be exact
    many = spark.range(0, 50_000).selectExpr("id as customer_id", "'free' as plan_tier", "'2024-02-01T06:00:00Z' as _loaded_at")
    big = customers.approx_customers_per_tier(many).first().customers_approx
    assert abs(big - 50_000) <= 0.05 * 50_000


def test_forecast_matches_seasonal_mean(current, current_rows):
    fc = analytics.channel_spend_forecast(current, horizon_days=14, lookback_weeks=4).collect()
    pdf = _pdf(current_rows)
    for r in fc:
        part = pdf[pdf.platform == r.platform]
        last = part.spend_date.max()
        daily = {d: sum((s for s in g.spend_usd if s is not None), Decimal(0)) for d, g in part.groupby("spend_date")}
        window = [last - dt.timedelta(days=i) for i in range(28)]
        same = [daily.get(d, Decimal(0)) for d in window if d.weekday() == r.forecast_date.weekday()]
        mean = sum(same) / len(same)
        assert r.forecast_spend_usd == mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.basis_days == len(same) and r.forecast_date == last + dt.timedelta(days=r.horizon_day)
    assert len(fc) == 2 * 14


def test_forecast_held_out_error_is_bounded(spark):
    # Made-up spend with a weekly pattern plus noise; the last 28 days are held out.
    rnd = random.Random(3)
    rows = []
    for day in range(140):
        d = D0 + dt.timedelta(days=day)
        level = 1000 + 400 * (d.weekday() >= 5)
        rows.append(("meta", "1", d, "c", 10, 5, Decimal(round(level + rnd.gauss(0, 50), 2)).quantize(Decimal("0.01")), dt.datetime(2024, 9, 1)))
    train = spark.createDataFrame(rows[:112], SCHEMA)
    fc = {r.forecast_date: float(r.forecast_spend_usd) for r in analytics.channel_spend_forecast(train, horizon_days=28).collect()}
    actual = {r[2]: float(r[6]) for r in rows[112:]}
    mape = sum(abs(fc[d] - a) / a for d, a in actual.items()) / len(actual)
    assert mape < 0.1
