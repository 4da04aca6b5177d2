"""Data tests and freshness checks.

A data test returns the violating rows, or a count of them; an empty result
is a pass.  :func:`evaluate_checks` runs a whole suite: the row-level tests
of one table (not null, expressions) become conditional counts of a single
aggregation, so each table is scanned once for all of them, and set-level
tests (unique, accepted values, relationships) are one aggregation or
anti-join each.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.functions.timestamps import seconds_between, to_ntz

# ---------------------------------------------------------------- single tests


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values occurring more than once, one row per value."""
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count("*").alias("n")).where("n > 1")


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Non-null values outside ``values`` (exact text), one row per value with its rows."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(F.col(col).alias("value")).agg(F.count("*").cast("bigint").alias("n"))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` has no ``field`` in the parent (anti-join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where ``predicate`` is false; a null result passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(pred, F.lit(True)))


def load_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows of a load and distinct non-null values of its id column (one row)."""
    return df.agg(F.count("*").cast("bigint").alias("num_rows"), F.count_distinct(key).cast("bigint").alias("num_keys"))


# ---------------------------------------------------------------- test suites


@dataclass(frozen=True)
class Check:
    """One declared data test on ``table.column``."""

    table: str
    column: str
    kind: str  # not_null | unique | accepted_values | relationships | expression | non_negative_spend
    values: tuple = ()
    parent: tuple[str, str] | None = None  # (table, field) for relationships
    predicate: str | None = None  # for expression


#: Kinds of checks that judge each row by itself.
ROW_LEVEL = ("not_null", "expression", "non_negative_spend")

REPORT_SCHEMA = "table_name string, column_name string, check string, failures bigint, status string"


def _row_level(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "expression":
        return F.count_if(~F.coalesce(F.expr(check.predicate), F.lit(True)))
    if check.kind == "non_negative_spend":
        return F.count_if(c < 0)
    raise ValueError(check.kind)


def _set_level(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.kind == "unique":
        return check_unique(df, check.column).agg(F.count("*").alias("failures"))
    if check.kind == "accepted_values":
        return check_accepted_values(df, check.column, check.values).agg(F.count("*").alias("failures"))
    if check.kind == "relationships":
        parent_table, field = check.parent
        return check_relationships(df, check.column, tables[parent_table], field).agg(F.count("*").alias("failures"))
    raise ValueError(check.kind)


def row_counts(checks: list[Check]) -> list[Column]:
    """Aggregates of one table's rows: their number, and the failures of those ``checks`` that judge single rows."""
    return [F.count("*").alias("rows"), *[_row_level(c).alias(f"{c.kind} {c.column}") for c in checks if c.kind in ROW_LEVEL]]


def evaluate_checks(
    spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check], counted: Mapping[str, Mapping[str, int]] | None = None
) -> DataFrame:
    """Failures and status of each check; tables absent from ``tables`` are skipped.

    ``counted`` holds the :func:`row_counts` of tables where these are known already, which saves a scan of each.
    """
    parts: list[DataFrame] = []
    counted = counted or {}
    row_level = [c for c in checks if c.kind in ROW_LEVEL and c.table in tables]
    known = [(c.table, c.column, c.kind, counted[c.table][f"{c.kind} {c.column}"]) for c in row_level if c.table in counted]
    if known:
        parts.append(spark.createDataFrame(known, "table_name string, column_name string, check string, failures bigint"))
    for table in dict.fromkeys(c.table for c in row_level if c.table not in counted):
        mine = [c for c in row_level if c.table == table]
        counts = tables[table].agg(*[_row_level(c).alias(f"c{i}") for i, c in enumerate(mine)])
        stack = ", ".join(f"'{c.column}', '{c.kind}', c{i}" for i, c in enumerate(mine))
        parts.append(
            counts.selectExpr(f"stack({len(mine)}, {stack}) as (column_name, check, failures)").select(
                F.lit(table).alias("table_name"), "column_name", "check", "failures"
            )
        )
    for c in checks:
        if c.kind in ("unique", "accepted_values", "relationships") and c.table in tables and (c.parent is None or c.parent[0] in tables):
            parts.append(
                _set_level(c, tables).select(
                    F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check"), "failures"
                )
            )
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        "check",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


# ---------------------------------------------------------------- freshness


@dataclass(frozen=True)
class FreshnessRule:
    """How old a source's newest load may get before it warns or errors."""

    source: str
    warn_after_hours: int
    error_after_hours: int


SPEND_FRESHNESS = (25, 49)
CUSTOMER_FRESHNESS = (49, 73)


def source_freshness(sources: list[tuple[FreshnessRule, DataFrame, str]], as_of) -> DataFrame:
    """Age of each source's newest load time at ``as_of``, graded pass, warn or error.

    ``sources`` pairs a rule with a DataFrame and its load-time column.  The
    status is ``error`` when the age is strictly above the error limit or the
    source has no load time at all, else ``warn`` when strictly above the warn
    limit, else ``pass``.
    """
    now = to_ntz(as_of)
    parts = []
    for rule, df, col in sources:
        newest = df.agg(F.max(col).cast("timestamp_ntz").alias("max_loaded_at"))
        age = seconds_between("max_loaded_at", now)
        parts.append(
            newest.select(
                F.lit(rule.source).alias("source"),
                "max_loaded_at",
                age.cast("bigint").alias("age_s"),
                F.when(F.col("max_loaded_at").isNull() | (age > rule.error_after_hours * 3600), "error")
                .when(age > rule.warn_after_hours * 3600, "warn")
                .otherwise("pass")
                .alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STATUS_RANK = {"pass": 0, "warn": 1, "error": 2}


def refresh_decision(freshness: DataFrame, level: str = "error") -> DataFrame:
    """One row: whether any source is at or above ``level`` (``warn`` or ``error``)."""
    threshold = STATUS_RANK[level]
    rank = F.when(F.col("status") == "error", 2).when(F.col("status") == "warn", 1).otherwise(0)
    stale = freshness.agg(F.count_if(rank >= threshold).cast("bigint").alias("stale_sources"))
    return stale.select((F.col("stale_sources") > 0).alias("needs_refresh"), "stale_sources")


def breach_periods(sources: list[tuple[FreshnessRule, DataFrame, str]]) -> DataFrame:
    """Periods in which a source was older than its limits, from gaps between deliveries.

    For consecutive distinct delivery times ``t1 < t2`` and each level whose
    limit the gap exceeds, the breach runs from ``t1 + limit`` to ``t2``.
    Delivery times are deduplicated first (a partial aggregation), so the
    window per source orders one row per delivery, not one per feed row.
    """
    times = None
    limits = []
    for rule, df, col in sources:
        part = df.select(F.lit(rule.source).alias("source"), F.col(col).cast("timestamp_ntz").alias("t1")).where(F.col("t1").isNotNull())
        times = part if times is None else times.unionByName(part)
        limits += [(rule.source, "warn", rule.warn_after_hours), (rule.source, "error", rule.error_after_hours)]
    spark = times.sparkSession
    levels = spark.createDataFrame(limits, "source string, level string, hours int")
    gaps = (
        times.distinct()
        .withColumn("t2", F.lead("t1").over(Window.partitionBy("source").orderBy("t1")))
        .where(F.col("t2").isNotNull())
    )
    start = F.col("t1") + F.make_dt_interval(F.lit(0), F.col("hours"))
    return (
        gaps.join(F.broadcast(levels), "source")
        .where(seconds_between("t1", "t2") > F.col("hours") * 3600)
        .select("source", "level", start.alias("breach_start"), F.col("t2").alias("breach_end"), seconds_between(start, "t2").cast("bigint").alias("duration_s"))
    )


# ---------------------------------------------------------------- schema checks


def schema_report(spark: SparkSession, feed: str, df: DataFrame, expected: T.StructType) -> DataFrame:
    """Expected against actual columns of one feed, with null counts of present columns.

    The comparison uses only schema metadata; null counts are one aggregation
    over the table.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields}
    names = list(wanted) + [n for n in actual if n not in wanted]
    meta = spark.createDataFrame(
        [(feed, n, n in wanted, n in actual, actual.get(n), (actual[n] == wanted[n]) if n in actual and n in wanted else None) for n in names],
        "feed string, column_name string, expected boolean, present boolean, actual_type string, type_ok boolean",
    )
    present = [n for n in names if n in actual]
    if not present:
        return meta.withColumn("null_rows", F.lit(None).cast("bigint"))
    counts = df.agg(*[F.count_if(F.col(f"`{n}`").isNull()).alias(f"c{i}") for i, n in enumerate(present)])
    stack = ", ".join(f"'{n}', c{i}" for i, n in enumerate(present))
    nulls = counts.selectExpr(f"stack({len(present)}, {stack}) as (column_name, null_rows)")
    return meta.join(nulls, "column_name", "left").select(
        "feed", "column_name", "expected", "present", "actual_type", "type_ok", F.col("null_rows").cast("bigint")
    )

