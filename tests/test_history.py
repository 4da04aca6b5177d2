"""Incremental upsert and type 2 history, case by case."""

import datetime as dt

from spendlake.operators import history

CUST = "customer_id bigint, email string, full_name string, plan_tier string, signup_date date, referral_source string, _loaded_at timestamp_ntz"
S = dt.date(2023, 1, 1)


def T(day):
    return dt.datetime(2024, 2, day, 6)


def batch(spark, rows):
    return spark.createDataFrame(rows, CUST)


def keyset(df):
    return sorted(((r.customer_id, r.email, r.plan_tier, r._loaded_at) for r in df.collect()), key=str)


def test_upsert_cases(spark):
    b1 = batch(spark, [(1, "a", "A", "free", S, None, T(1)), (2, "b", "B", "free", S, None, T(1)), (None, "n", "N", "free", S, None, T(1))])
    t1 = history.incremental_upsert(None, b1)
    assert len(t1.collect()) == 3
    b2 = batch(
        spark,
        [
            (1, "a2", "A", "growth", S, "ads", T(2)),  # newer: replaces
            (3, "c", "C", "free", S, "ads", T(1)),  # at the mark: ignored even though new
            (4, "d", "D", "free", S, "ads", None),  # null time: never loads
            (None, "n2", "N", "free", S, None, T(2)),  # null key: added
            (5, "e", "E", "free", S, None, T(2)),
            (5, "e", "E", "free", S, None, T(2)),  # duplicate key kept
        ],
    )
    t2 = history.incremental_upsert(t1, b2)
    want = sorted(
        [(1, "a2", "growth", T(2)), (2, "b", "free", T(1)), (None, "n", "free", T(1)), (None, "n2", "free", T(2)), (5, "e", "free", T(2)), (5, "e", "free", T(2))],
        key=str,
    )
    assert keyset(t2) == want
    assert keyset(history.incremental_upsert(t2, b2)) == want  # same batch again: no change


def test_upsert_adds_new_columns(spark):
    old = spark.createDataFrame([(1, "a", T(1))], "customer_id bigint, email string, _loaded_at timestamp_ntz")
    new = spark.createDataFrame([(2, "b", T(2), "ads")], "customer_id bigint, email string, _loaded_at timestamp_ntz, referral_source string")
    out = history.incremental_upsert(old, new)
    assert out.columns == ["customer_id", "email", "_loaded_at", "referral_source"]
    assert sorted((r.customer_id, r.referral_source) for r in out.collect()) == [(1, None), (2, "ads")]


def test_replay_equals_one_extract_at_a_time(spark):
    extracts = [
        [(1, "a", "A", "free", S, None, T(1)), (2, "b", "B", "free", S, None, T(1))],
        [(1, "a", "A", "growth", S, None, T(2)), (3, "c", "C", "free", S, None, T(2))],
        [(2, "b", "B2", "free", S, None, T(3)), (2, "b", "B2", "free", S, None, T(3))],
    ]
    step = None
    for rows in extracts:
        step = history.incremental_upsert(step, batch(spark, rows))
    whole = history.incremental_upsert(None, batch(spark, [r for e in extracts for r in e]))
    assert sorted(map(tuple, step.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def versions(run):
    return sorted(((r.customer_id, r.email, r.plan_tier, r.valid_from, r.valid_to) for r in run.closed.unionByName(run.open).collect()), key=str)


def of(rows, key):
    return sorted((v for v in rows if v[0] == key), key=str)


def test_scd2_cases(spark):
    rows = [
        (1, None, "A", "free", S, None, T(1)),
        (1, "x@e", "A", "free", S, None, T(2)),  # email null -> value: new version
        (1, "x@e", "A renamed", "free", S, None, T(3)),  # only the name changed: nothing
        (1, None, "A", "free", S, None, T(4)),  # value -> null: new version
        (2, None, "B", "free", S, None, T(1)),
        (2, None, "B", "free", S, None, T(2)),  # null -> null: no change
        (3, "c", "C", "free", S, None, T(1)),
        (3, "c", "C", "growth", S, None, T(2)),
        (3, "c", "C", "free", S, None, T(3)),  # reverts: a third version
        (4, "d", "D", "free", S, None, T(1)),
        (4, "d", "D", "Pro", S, None, T(2)),
        (4, "d", "D", "growth", S, None, T(2)),  # conflicting rows in one extract: skipped
        (4, "d", "D", "free", S, None, T(3)),
    ]
    run = history.scd2_merge(None, batch(spark, rows))
    got = versions(run)
    assert of(got, 1) == of([(1, None, "free", T(1), T(2)), (1, "x@e", "free", T(2), T(4)), (1, None, "free", T(4), None)], 1)
    assert of(got, 2) == [(2, None, "free", T(1), None)]
    assert of(got, 3) == of([(3, "c", "free", T(1), T(2)), (3, "c", "growth", T(2), T(3)), (3, "c", "free", T(3), None)], 3)
    assert of(got, 4) == [(4, "d", "free", T(1), None)]
    assert [(r.customer_id, r.loaded_at) for r in run.conflicts.collect()] == [(4, T(2))]


def test_scd2_incremental_equals_replay_and_is_idempotent(spark):
    e1 = [(1, "a", "A", "free", S, None, T(1)), (2, "b", "B", "free", S, None, T(1))]
    e2 = [(1, "a", "A", "growth", S, None, T(2)), (3, "c", "C", "free", S, None, T(2))]
    e3 = [(1, "a", "A", "free", S, None, T(3)), (2, "b2", "B", "free", S, None, T(3))]
    whole = history.scd2_merge(None, batch(spark, e1 + e2 + e3))
    first = history.scd2_merge(None, batch(spark, e1))
    closed = first.closed
    state = first.open
    for rows in (e2, e3, e3):  # the last repeats an applied extract
        mark = history.high_water_mark(state, "valid_from")
        step = history.scd2_merge(state, batch(spark, rows), applied_mark=mark)
        closed = closed.unionByName(step.closed)
        state = step.open
    stepwise = sorted(map(tuple, closed.unionByName(state).select(*history.HISTORY_COLUMNS).collect()), key=str)
    assert stepwise == sorted(map(tuple, whole.history().collect()), key=str)


def test_integrity_violations_and_transitions(spark):
    hist = spark.createDataFrame(
        [
            (1, "free", T(1), T(3)),
            (1, "growth", T(2), None),  # overlaps the first, opened later
            (1, "free", T(4), None),  # a second open version, also overlapping
            (2, "free", T(5), T(5)),  # empty interval, and no open version
            (3, "free", T(1), T(2)),
            (3, "growth", T(2), None),
        ],
        "customer_id bigint, plan_tier string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    found = {(r.customer_id, r.violation, r.valid_from): r.n for r in history.snapshot_integrity(hist).collect()}
    # Customer 1: versions [1,3) and [2,open) overlap; [4,open) overlaps [2,open) only.
    assert found == {
        (1, "open_versions", None): 2,
        (1, "overlap", T(2)): 1,
        (1, "overlap", T(4)): 1,
        (2, "empty_interval", T(5)): 1,
        (2, "open_versions", None): 0,
    }
    moves = [(r.changed_at, r.from_tier, r.to_tier, r.customers) for r in history.tier_transitions(hist).collect()]
    assert moves == [(T(2), "free", "growth", 1)]


def test_as_of_is_half_open(spark):
    hist = spark.createDataFrame(
        [(1, "a", "A", "free", S, T(1), T(3)), (1, "a", "A", "growth", S, T(3), None), (2, "b", "B", "free", S, T(4), None)],
        "customer_id bigint, email string, full_name string, plan_tier string, signup_date date, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    at = {r.customer_id: r.plan_tier for r in history.history_as_of(hist, T(3)).collect()}
    assert at == {1: "growth"}
    assert {r.customer_id for r in history.history_as_of(hist, dt.datetime(2024, 2, 2)).collect()} == {1}


def test_tier_funnel_counts_moves_between_extracts(spark):
    hist = spark.createDataFrame(
        [
            (1, "free", T(1), T(2)),
            (1, "growth", T(2), None),  # upgrade at the second extract
            (2, "enterprise", T(1), T(3)),
            (2, "starter", T(3), None),  # downgrade at the third extract
            (3, "Pro", T(1), T(2)),
            (3, "free", T(2), None),  # an unranked tier moves nowhere
            (4, "free", T(3), None),  # first seen at the third extract
        ],
        "customer_id bigint, plan_tier string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    times = spark.createDataFrame([(T(1),), (T(2),), (T(3),), (T(3),)], "loaded_at timestamp_ntz")
    got = {(r.loaded_at, r.plan_tier): (r.customers, r.upgrades, r.downgrades) for r in history.tier_funnel(hist, times).collect()}
    assert got == {
        (T(1), "free"): (1, 0, 0),
        (T(1), "enterprise"): (1, 0, 0),
        (T(1), "Pro"): (1, 0, 0),
        (T(2), "growth"): (1, 1, 0),
        (T(2), "enterprise"): (1, 0, 0),
        (T(2), "free"): (1, 0, 0),
        (T(3), "growth"): (1, 0, 0),
        (T(3), "starter"): (1, 0, 1),
        (T(3), "free"): (2, 0, 0),
    }
