"""Month close, acquisition cost and budget split over small made-up rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from spendlake.operators.finance import best_budgets, budget_reallocation, customer_acquisition_cost, month_close_true_up

DELIVERIES = "platform string, campaign_id string, spend_date date, campaign_name string, impressions int, clicks int, spend_usd decimal(12,2), extracted_at timestamp_ntz"
JAN_30, FEB_1 = dt.date(2024, 1, 30), dt.date(2024, 2, 1)


def row(campaign, day, spend, landed, clicks=1, platform="meta"):
    return platform, campaign, day, "name", 10, clicks, None if spend is None else D(spend), landed


def test_month_close(spark):
    close = dt.datetime(2024, 2, 4)
    after = close + dt.timedelta(microseconds=1)
    rows = [
        row("1", JAN_30, "1.00", close),  # booked at the very close, restated later
        row("1", JAN_30, "1.50", after),
        row("2", JAN_30, "4.00", after),  # late
        row("3", JAN_30, "2.00", close),  # booked, then in conflict
        row("3", JAN_30, "2.00", after),
        row("3", JAN_30, "3.00", after),
        row("4", JAN_30, None, close),
        row("4", JAN_30, None, after),
        row(None, JAN_30, "9.00", close),
        row("1", FEB_1, None, after),
    ]
    got = {r[2]: tuple(r)[3:] for r in month_close_true_up(spark.createDataFrame(rows, DELIVERIES)).collect()}
    assert got[1] == (close, D("3.00"), D("5.50"), D("2.50"), 1, 1)
    assert got[2] == (dt.datetime(2024, 3, 4), D("0.00"), D("0.00"), D("0.00"), 0, 0)


def test_acquisition_cost(spark):
    spend = spark.createDataFrame(
        [row("1", JAN_30, "10.00", None), row("2", JAN_30, "0.05", None), row("1", FEB_1, "7.00", None), row("1", JAN_30, None, None, platform="google")],
        DELIVERIES,
    )
    customers = spark.createDataFrame(
        [
            (1, JAN_30, "paid_social"),
            (1, JAN_30, "paid_social"),  # stored twice
            (2, JAN_30, "paid_social"),
            (None, JAN_30, "paid_social"),
            (3, JAN_30, "Paid_Social"),
            (4, JAN_30, "paid_search"),
            (5, FEB_1, "paid_social"),
        ],
        "customer_id bigint, signup_date date, referral_source string",
    )
    times = spark.createDataFrame([(dt.datetime(2024, 1, 31, 6),), (None,)], "loaded_at timestamp_ntz")
    got = sorted(map(tuple, customer_acquisition_cost(spend, customers, times).collect()))
    assert got == [("google", 2024, 1, None, 1, None), ("meta", 2024, 1, D("10.05"), 2, D("5.03"))]


def test_budget_moves_to_the_campaign_with_better_returns(spark):
    days = [JAN_30 + dt.timedelta(days=i) for i in range(20)]
    # Clicks are 10 and 20 times the square root of spend.
    rows = [row(c, day, str(s * s), None, clicks=k * s) for c, k in (("1", 10), ("2", 20)) for s, day in enumerate(days, start=1)]
    rows += [row("3", JAN_30, "0.00", None), row("3", FEB_1, None, None)]
    got = {r.campaign_id: r for r in budget_reallocation(spark.createDataFrame(rows, DELIVERIES), moved_share=1.0).collect()}
    assert set(got) == {"1", "2"} and got["1"].elasticity == pytest.approx(0.5)
    # Equal marginal clicks: budgets in proportion to the squares of 10 and 20.
    assert float(got["2"].proposed_budget_usd / got["1"].proposed_budget_usd) == pytest.approx(4, rel=1e-3)
    assert sum(r.proposed_budget_usd for r in got.values()) == pytest.approx(sum(r.current_budget_usd for r in got.values()), abs=D("0.02"))
    assert sum(r.expected_clicks_proposed for r in got.values()) > sum(r.expected_clicks_now for r in got.values())


def test_budget_moves_to_the_platform_with_better_returns(spark):
    days = [JAN_30 + dt.timedelta(days=i) for i in range(20)]
    rows = [row("1", day, str(s * s), None, clicks=k * s, platform=p) for p, k in (("meta", 10), ("google", 20)) for s, day in enumerate(days, start=1)]
    got = {r.platform: r for r in budget_reallocation(spark.createDataFrame(rows, DELIVERIES), moved_share=1.0).collect()}
    assert float(got["google"].proposed_budget_usd / got["meta"].proposed_budget_usd) == pytest.approx(4, rel=1e-3)
    assert sum(r.proposed_budget_usd for r in got.values()) == pytest.approx(sum(r.current_budget_usd for r in got.values()), abs=D("0.02"))


def test_best_budgets_have_equal_returns():
    platforms = {"a": (3.0, 0.5, 600.0), "b": (5.0, 0.7, 300.0), "c": (9.0, 0.0, 50.0), "d": (0.0, 0.4, 10.0)}
    found = best_budgets(platforms, days=30)
    returns = [e * (found[name] / 30 / weights) ** (e - 1) for name, (weights, e, _) in platforms.items() if name in "ab"]
    assert returns[0] == pytest.approx(returns[1]) and sum(found.values()) == pytest.approx(960)
    assert (found["c"], found["d"]) == (50.0, 10.0)


def test_spend_without_clicks_is_budget_to_move(spark):
    days = [JAN_30 + dt.timedelta(days=i) for i in range(3)]
    rows = [row("1", day, "30.00", None, clicks=5) for day in days[:2]] + [row("1", days[2], "30.00", None, clicks=0)]
    rows += [row("2", day, "10.00", None, clicks=clicks) for day, clicks in zip(days, (0, None, 0), strict=True)]
    rows += [row("3", days[0], "9.00", None, clicks=0, platform="google")]
    got = {r.campaign_id: r for r in budget_reallocation(spark.createDataFrame(rows, DELIVERIES), history_days=30, moved_share=0.5).collect()}
    budgets = {name: (r.active_days, r.current_budget_usd, r.proposed_budget_usd) for name, r in got.items()}
    assert budgets == {"1": (2, D("90.00"), D("105.00")), "2": (0, D("30.00"), D("15.00")), "3": (0, D("9.00"), D("9.00"))}
    assert got["2"].expected_clicks_now == got["2"].expected_clicks_proposed == 0
