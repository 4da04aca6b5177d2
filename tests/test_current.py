"""Latest-delivery merge: restatements, repeats, conflicts, null keys and merge laws."""

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from spendlake.operators.current import current_from_frontier, delivery_frontier, latest_delivery, restatements

SCHEMA = "platform string, campaign_id string, spend_date date, campaign_name string, impressions int, clicks int, spend_usd decimal(12,2), extracted_at timestamp_ntz"
D1 = dt.date(2024, 1, 1)


def t(h):
    return dt.datetime(2024, 1, 2, h)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_wins_repeats_count_once_conflicts_set_aside(spark):
    data = [
        ("meta", "1", D1, "a", 10, 1, Decimal("1.00"), t(1)),
        ("meta", "1", D1, "a", 12, 1, Decimal("2.00"), t(5)),  # restatement
        ("meta", "1", D1, "a", 12, 1, Decimal("2.00"), t(5)),  # exact repeat
        ("meta", "2", D1, "b", 1, 0, None, t(3)),
        ("meta", "2", D1, "b", 1, 0, Decimal("0.50"), t(3)),  # conflict at the newest time
        ("google", "1", D1, "g", 7, 2, Decimal("3.00"), t(2)),  # same id, other platform
        ("meta", None, D1, "x", 1, 1, Decimal("1.00"), t(2)),
        ("meta", "3", None, "y", 1, 1, Decimal("1.00"), t(2)),
    ]
    merged = latest_delivery(spark.createDataFrame(data, SCHEMA))
    assert rows_of(merged.current) == [
        ("google", "1", D1, "g", 7, 2, Decimal("3.00"), t(2)),
        ("meta", "1", D1, "a", 12, 1, Decimal("2.00"), t(5)),
    ]
    assert rows_of(merged.conflicts) == [("meta", "2", D1, t(3))]
    assert merged.null_keys.count() == 2


def _random_deliveries(seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(60):
        rows.append(
            (
                rnd.choice(["meta", "google"]),
                rnd.choice(["1", "2", "3"]),
                D1 + dt.timedelta(days=rnd.randint(0, 2)),
                rnd.choice(["n", "N", "n "]),
                rnd.randint(0, 3),
                rnd.choice([None, 0, 1]),
                rnd.choice([None, Decimal("1.00"), Decimal("-0.01")]),
                t(rnd.randint(0, 3)),
            )
        )
    return rows


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_merge_is_order_independent_and_idempotent(spark, seed):
    rows = _random_deliveries(seed)
    whole = latest_delivery(spark.createDataFrame(rows, SCHEMA))
    half = len(rows) // 2
    state = delivery_frontier(spark.createDataFrame(rows[half:], SCHEMA))
    state = delivery_frontier(state.drop("conflict").unionByName(spark.createDataFrame(rows[:half], SCHEMA)))
    again = delivery_frontier(state.drop("conflict").unionByName(spark.createDataFrame(rows[:half], SCHEMA)))
    for st_ in (state, again):
        split = current_from_frontier(st_)
        assert rows_of(split.current) == rows_of(whole.current)
        assert rows_of(split.conflicts) == rows_of(whole.conflicts)


def test_restatements(spark):
    data = [
        ("meta", "1", D1, "a", 10, 1, Decimal("1.00"), t(1)),
        ("meta", "1", D1, "a", 10, 1, Decimal("1.50"), t(4)),
        ("meta", "2", D1, "b", 10, 1, Decimal("1.00"), t(1)),
        ("meta", "2", D1, "renamed", 10, 1, Decimal("1.00"), t(4)),  # only the name changed
        ("meta", "3", D1, "c", 10, 1, Decimal("1.00"), t(1)),
        ("meta", "3", D1, "c", 10, 1, Decimal("2.00"), t(1)),  # differs at the first time
        ("meta", "3", D1, "c", 10, 1, Decimal("3.00"), t(4)),
    ]
    out = rows_of(restatements(spark.createDataFrame(data, SCHEMA)))
    assert out == [("meta", "1", D1, 2, t(1), t(4), Decimal("1.00"), Decimal("1.50"), Decimal("0.50"))]
