"""Incremental loading and type 2 history for keyed extracts.

Both operators consume stacked extracts: every row carries the time of the
extract it belongs to (``_loaded_at``), and applying several extracts at once
gives the same result as applying them one by one in ascending order.

* :func:`incremental_upsert` keeps, for each key, the rows of the newest
  extract that contains it, advancing a high-water mark so that extracts at or
  before the mark change nothing.  Deletes never propagate.
* :func:`scd2_merge` keeps every version of each key: a change of a checked
  column closes the open version and opens a new one.  Only open versions take
  part; closed history is never read or rewritten, so a run costs in
  proportion to the number of keys and new rows, not to the length of history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.keys import surrogate_key
from spendlake.functions.timestamps import to_ntz

SNAPSHOT_COLUMNS = [
    "customer_id",
    "email",
    "full_name",
    "plan_tier",
    "signup_date",
    "referral_source",
    "_loaded_at",
]
SCD_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]
HISTORY_COLUMNS = SNAPSHOT_COLUMNS + SCD_COLUMNS


def high_water_mark(target: DataFrame | None, ts_col: str = "_loaded_at"):
    """Greatest ``ts_col`` already in ``target`` (one aggregated value), or None."""
    if target is None:
        return None
    return target.agg(F.max(ts_col).alias("mark")).first()["mark"]


def high_water_filter(batch: DataFrame, mark, ts_col: str = "_loaded_at") -> DataFrame:
    """Rows strictly newer than ``mark``; rows with a null time never pass.

    The mark is a literal, so the comparison reaches the Parquet scan as a
    pushed filter and skips row groups that hold only old extracts.
    """
    rows = batch.where(F.col(ts_col).isNotNull())
    return rows if mark is None else rows.where(F.col(ts_col) > to_ntz(mark))


def latest_rows_per_key(df: DataFrame, key: str, ts_col: str) -> DataFrame:
    """All rows of each non-null key at its greatest ``ts_col``; null-key rows all kept.

    The newest time per key comes from a partial aggregation, and rows are
    matched back with an equi-join on (key, time); a key holding a third of
    all rows is split by adaptive skew-join handling instead of landing in a
    single window partition.
    """
    keyed = df.where(F.col(key).isNotNull())
    newest = keyed.groupBy(key).agg(F.max(ts_col).alias("_newest"))
    kept = keyed.join(newest, on=[key], how="inner").where(F.col(ts_col) == F.col("_newest")).drop("_newest")
    return kept.unionByName(df.where(F.col(key).isNull()))


def incremental_upsert(target: DataFrame | None, batch: DataFrame, key: str = "customer_id", ts_col: str = "_loaded_at") -> DataFrame:
    """The next state of an incremental table keyed by ``key``.

    With no target the batch's extracts are applied from scratch.  Otherwise
    only rows newer than the target's high-water mark take part; a key they
    carry has all its target rows replaced, other keys keep theirs, and rows
    with a null key are only ever added.  Duplicate keys within one extract are
    kept (the uniqueness test reports them).  Columns the batch gains are added
    to the table, null on untouched rows; no column is ever dropped.
    """
    mark = high_water_mark(target, ts_col)
    new = high_water_filter(batch, mark, ts_col)
    combined = new if target is None else target.unionByName(new, allowMissingColumns=True)
    return latest_rows_per_key(combined, key, ts_col)


@dataclass
class SnapshotRun:
    """Result of applying extracts to a type 2 history."""

    closed: DataFrame  # versions closed by this run
    open: DataFrame  # every open version after this run
    conflicts: DataFrame  # keys skipped in an extract because their rows disagree
    cached: DataFrame | None = None  # per-extract aggregate kept while the outputs are written

    def release(self) -> None:
        """Drop the cached per-extract aggregate once the outputs are written."""
        if self.cached is not None:
            self.cached.unpersist()

    def history(self, closed_before: DataFrame | None = None) -> DataFrame:
        parts = [self.closed, self.open] + ([closed_before] if closed_before is not None else [])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*HISTORY_COLUMNS)


def _check_struct(check_cols) -> Column:
    return F.struct(*[F.col(c) for c in check_cols])


def scd2_merge(
    open_versions: DataFrame | None,
    batch: DataFrame,
    key: str = "customer_id",
    check_cols: tuple[str, ...] = ("plan_tier", "email"),
    ts_col: str = "_loaded_at",
    value_cols: list[str] = SNAPSHOT_COLUMNS,
    applied_mark=None,
) -> SnapshotRun:
    """Apply the extracts in ``batch`` to a type 2 history, check strategy.

    ``open_versions`` are the history's open rows (``valid_to`` null) or None
    for a new history; ``applied_mark`` is the latest extract time already
    applied, so replaying old extracts changes nothing.  Within one extract a
    key whose rows are not all identical is skipped and reported as a
    conflict.  A version holds the values of the row that opened it;
    ``valid_from = updated_at =`` the extract time, ``valid_to`` is the time
    of the next version, and a key missing from an extract stays open.
    Comparisons of checked columns are exact and null-safe.
    """
    rows = high_water_filter(batch.where(F.col(key).isNotNull()), applied_mark, ts_col)
    values = F.struct(*[F.col(c) for c in value_cols])
    per_extract = rows.groupBy(key, ts_col).agg(
        F.min(values).alias("lo"), F.max(values).alias("hi"), F.count("*").alias("n_rows")
    )
    # Both the versions and the conflicts derive from this aggregate; keep it
    # for the second use (lost blocks are recomputed from lineage).
    per_extract = per_extract.persist(StorageLevel.MEMORY_AND_DISK)
    consistent = F.col("lo").eqNullSafe(F.col("hi"))
    conflicts = per_extract.where(~consistent).select(key, F.col(ts_col).alias("loaded_at"), F.col("n_rows").cast("bigint"))
    arriving = per_extract.where(consistent).select(
        *[F.col("hi")[c].alias(c) for c in value_cols],
        F.col(ts_col).alias("_t"),
        F.lit(False).alias("_stored"),
        F.lit(None).cast("string").alias("scd_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    candidates = arriving
    if open_versions is not None:
        stored = open_versions.select(
            *value_cols, F.col("valid_from").alias("_t"), F.lit(True).alias("_stored"), "scd_id", "updated_at"
        )
        candidates = stored.unionByName(arriving)

    by_key = Window.partitionBy(key).orderBy("_t")
    previous = F.lag(_check_struct(check_cols)).over(by_key)
    changed = F.col("_stored") | previous.isNull() | ~_check_struct(check_cols).eqNullSafe(previous)
    versions = candidates.withColumn("_opens", changed).where("_opens")
    versions = versions.withColumn("valid_to", F.lead("_t").over(by_key))
    versions = versions.select(
        *value_cols,
        F.when(F.col("_stored"), F.col("scd_id")).otherwise(surrogate_key(key, "_t")).alias("scd_id"),
        F.when(F.col("_stored"), F.col("updated_at")).otherwise(F.col("_t")).alias("updated_at"),
        F.col("_t").alias("valid_from"),
        "valid_to",
    )
    return SnapshotRun(
        closed=versions.where(F.col("valid_to").isNotNull()),
        open=versions.where(F.col("valid_to").isNull()),
        conflicts=conflicts,
        cached=per_extract,
    )


def history_as_of(history: DataFrame, moment, key: str = "customer_id") -> DataFrame:
    """Each key's version valid at ``moment`` (half-open intervals)."""
    t = to_ntz(moment)
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(valid).select(key, "email", "full_name", "plan_tier", "signup_date", "valid_from")


def snapshot_integrity(history: DataFrame, key: str = "customer_id") -> DataFrame:
    """Violations of a well-formed type 2 history; a correct history gives no rows.

    * ``open_versions``: a key with other than exactly one open version.
    * ``empty_interval``: a version with ``valid_to <= valid_from``.
    * ``overlap``: pairs of a key's versions whose half-open intervals
      intersect, reported at the later version's ``valid_from`` with ``n`` the
      number of pairs.  Pairs are counted with a sweep over interval starts
      and ends per key, never by pairing versions.
    """
    out_cols = [key, "violation", "valid_from", "n"]
    open_count = (
        history.groupBy(key)
        .agg(F.count_if(F.col("valid_to").isNull()).alias("n"))
        .where(F.col("n") != 1)
        .select(key, F.lit("open_versions").alias("violation"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.col("n").cast("bigint"))
    )
    empty = (
        history.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
        .groupBy(key, "valid_from")
        .agg(F.count("*").cast("bigint").alias("n"))
        .select(key, F.lit("empty_interval").alias("violation"), "valid_from", "n")
    )
    live = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).select(key, "valid_from", "valid_to")
    # Sweep events ordered by (time, kind): ends (0) before probes (1) before starts (2),
    # so at a probe the running sum counts intervals started earlier and not yet ended.
    starts = live.select(key, F.col("valid_from").alias("t"), F.lit(2).alias("kind"), F.lit(1).alias("delta"))
    ends = live.where(F.col("valid_to").isNotNull()).select(key, F.col("valid_to").alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("delta"))
    probes = live.select(key, F.col("valid_from").alias("t"), F.lit(1).alias("kind"), F.lit(0).alias("delta"))
    sweep = Window.partitionBy(key).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stabbed = (
        starts.unionByName(ends)
        .unionByName(probes)
        .withColumn("open_before", F.sum("delta").over(sweep))
        .where(F.col("kind") == 1)
        .groupBy(key, F.col("t").alias("valid_from"))
        .agg(F.sum("open_before").alias("earlier"), F.count("*").alias("same_start"))
    )
    pairs = F.col("earlier") + F.col("same_start") * (F.col("same_start") - 1) / 2
    overlap = stabbed.select(key, F.lit("overlap").alias("violation"), "valid_from", pairs.cast("bigint").alias("n")).where(F.col("n") > 0)
    return open_count.select(*out_cols).unionByName(empty.select(*out_cols)).unionByName(overlap.select(*out_cols))


def tier_transitions(history: DataFrame, key: str = "customer_id", col: str = "plan_tier") -> DataFrame:
    """Moves of ``col`` between consecutive versions, counted per change time and pair.

    Consecutive versions are matched by an equi-join on (key, time): the
    earlier version's ``valid_to`` equals the later one's ``valid_from``.
    """
    before = history.where(F.col("valid_to").isNotNull()).select(key, F.col("valid_to").alias("changed_at"), F.col(col).alias("from_tier"))
    after = history.select(key, F.col("valid_from").alias("changed_at"), F.col(col).alias("to_tier"))
    moves = before.join(after, on=[key, "changed_at"], how="inner").where(~F.col("from_tier").eqNullSafe(F.col("to_tier")))
    return moves.groupBy("changed_at", "from_tier", "to_tier").agg(F.count("*").cast("bigint").alias("customers"))


# Order of the valid plan tiers, lowest first; other values are not ranked.
TIER_ORDER = ("free", "starter", "growth", "enterprise")


def _tier_rank(c: Column) -> Column:
    rank = F.lit(None).cast("int")
    for i, tier in enumerate(TIER_ORDER, start=1):
        rank = F.when(c == tier, F.lit(i)).otherwise(rank)
    return rank


def tier_funnel(history: DataFrame, extract_times: DataFrame, key: str = "customer_id") -> DataFrame:
    """Customers per plan tier at each extract, with upgrades and downgrades since the previous one.

    ``extract_times`` holds one ``loaded_at`` per extract.  Version bounds are
    extract times, so each version is matched to the extracts it covers by
    equi-joins on those times and an explode of the covered extract numbers;
    no range join is needed.  A customer counts at an extract when a version
    is valid then (deletes do not close versions).  ``upgrades`` and
    ``downgrades`` count customers of the tier who were in a lower or higher
    valid tier at the previous extract.
    """
    numbered = extract_times.select("loaded_at").distinct().withColumn("idx", F.row_number().over(Window.orderBy("loaded_at")))
    starts = numbered.select(F.col("loaded_at").alias("valid_from"), F.col("idx").alias("first_idx"))
    ends = numbered.select(F.col("loaded_at").alias("valid_to"), F.col("idx").alias("end_idx"))
    after_last = numbered.agg(F.max("idx") + 1).scalar()
    spans = history.join(starts, "valid_from").join(ends, "valid_to", "left")
    state = spans.select(
        key,
        "plan_tier",
        F.explode(F.sequence("first_idx", F.coalesce("end_idx", after_last) - 1)).alias("idx"),
    )
    previous = state.select(key, (F.col("idx") + 1).alias("idx"), F.col("plan_tier").alias("previous_tier"))
    moves = state.join(previous, [key, "idx"], "left")
    now, before = _tier_rank(F.col("plan_tier")), _tier_rank(F.col("previous_tier"))
    counts = moves.groupBy("idx", "plan_tier").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.count_if(now > before).cast("bigint").alias("upgrades"),
        F.count_if(now < before).cast("bigint").alias("downgrades"),
    )
    return counts.join(numbered, "idx").select("loaded_at", "plan_tier", "customers", "upgrades", "downgrades")
