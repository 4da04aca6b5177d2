"""Data tests must be seen to fail on planted faults; freshness grading at its limits."""

import datetime as dt

from pyspark.sql import functions as F

from spendlake.operators import quality
from spendlake.operators.quality import Check, evaluate_checks

AS_OF = "2024-01-10 00:00:00"


def test_checks_count_planted_faults(spark):
    child = spark.createDataFrame(
        [("k1", "a", 1.0), ("k1", "b", -1.0), ("k2", None, None), ("k3", "zz", 2.0), (None, "a", 0.0)],
        "key string, parent string, spend double",
    )
    parent = spark.createDataFrame([("a",), ("b",)], "id string")
    checks = [
        Check("child", "key", "not_null"),
        Check("child", "key", "unique"),
        Check("child", "parent", "accepted_values", values=("a", "b")),
        Check("child", "parent", "relationships", parent=("parent", "id")),
        Check("child", "spend", "expression", predicate="spend >= 0"),
        Check("child", "spend", "non_negative_spend"),
    ]
    got = {(r.column_name, r.check): (r.failures, r.status) for r in evaluate_checks(spark, {"child": child, "parent": parent}, checks).collect()}
    assert got == {
        ("key", "not_null"): (1, "fail"),
        ("key", "unique"): (1, "fail"),
        ("parent", "accepted_values"): (1, "fail"),
        ("parent", "relationships"): (1, "fail"),
        ("spend", "expression"): (1, "fail"),
        ("spend", "non_negative_spend"): (1, "fail"),
    }
    clean = child.where("key = 'k3'").withColumn("parent", F.lit("a"))
    passed = evaluate_checks(spark, {"child": clean, "parent": parent}, checks).collect()
    assert {r.status for r in passed} == {"pass"}


def _source(spark, hours_ago):
    t = dt.datetime(2024, 1, 10) - dt.timedelta(hours=hours_ago[0], seconds=hours_ago[1])
    return spark.createDataFrame([(t,)], "extracted_at timestamp_ntz")


def test_freshness_limits(spark):
    rule = quality.FreshnessRule("s", 25, 49)
    grades = []
    for age in [(25, 0), (25, 1), (49, 0), (49, 1)]:
        grades.append(quality.source_freshness([(rule, _source(spark, age), "extracted_at")], AS_OF).first().status)
    assert grades == ["pass", "warn", "warn", "error"]
    empty = spark.createDataFrame([], "extracted_at timestamp_ntz")
    row = quality.source_freshness([(rule, empty, "extracted_at")], AS_OF).first()
    assert (row.max_loaded_at, row.age_s, row.status) == (None, None, "error")


def test_refresh_decision_levels(spark):
    fresh = spark.createDataFrame([("a", "warn"), ("b", "pass")], "source string, status string")
    assert tuple(quality.refresh_decision(fresh).first()) == (False, 0)
    assert tuple(quality.refresh_decision(fresh, "warn").first()) == (True, 1)
    stale = spark.createDataFrame([("a", "error"), ("b", "warn")], "source string, status string")
    assert tuple(quality.refresh_decision(stale).first()) == (True, 1)


def test_breach_periods(spark):
    times = [dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 2, 6), dt.datetime(2024, 1, 4, 8), dt.datetime(2024, 1, 4, 8)]
    df = spark.createDataFrame([(t,) for t in times], "extracted_at timestamp_ntz")
    rule = quality.FreshnessRule("s", 25, 49)
    got = sorted((r.level, r.breach_start, r.breach_end, r.duration_s) for r in quality.breach_periods([(rule, df, "extracted_at")]).collect())
    assert got == [
        ("error", dt.datetime(2024, 1, 4, 7), dt.datetime(2024, 1, 4, 8), 3600),
        ("warn", dt.datetime(2024, 1, 3, 7), dt.datetime(2024, 1, 4, 8), 25 * 3600),
    ]


def test_schema_report(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, None, "x")], "a bigint, b string, extra string")
    expected = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DateType()), T.StructField("missing", T.StringType())])
    got = {r.column_name: (r.expected, r.present, r.actual_type, r.type_ok, r.null_rows) for r in quality.schema_report(spark, "f", df, expected).collect()}
    assert got == {
        "a": (True, True, "bigint", True, 0),
        "b": (True, True, "string", False, 1),
        "missing": (True, False, None, None, None),
        "extra": (False, True, "string", None, 0),
    }


def test_quarantine_split_covers_every_raw_row(spark, data_root, fresh_warehouse):
    from spendlake.plans import jobs
    from spendlake.plans.inputs import Inputs

    folder = f"{data_root}/odd"
    inputs = Inputs(spark, folder)
    jobs.spend_quarantine(spark, folder)
    jobs.customers_quarantine(spark, folder)
    spend = inputs.warehouse.read("quarantine", "spend_split")
    assert spend.count() == inputs.meta_raw().count() + inputs.google_raw().count()
    assert spend.where("outcome = 'clean'").where("size(reasons) > 0").count() == 0
    people = inputs.warehouse.read("quarantine", "customers_split")
    assert people.count() == inputs.customers_raw().count()
    assert {r.outcome for r in people.select("outcome").distinct().collect()} == {"clean", "quarantined"}


def test_single_checks_return_violating_rows(spark):
    from spendlake.operators.quality import check_expression, check_not_null, check_relationships

    df = spark.createDataFrame([(1, 2.0), (None, -1.0), (3, None)], "k int, v double")
    assert check_not_null(df, "k").count() == 1
    assert [r.k for r in check_expression(df, "v >= 0").collect()] == [None]  # a null result passes
    parent = spark.createDataFrame([(1,)], "k int")
    assert sorted(r.k for r in check_relationships(df, "k", parent, "k").collect()) == [3]
