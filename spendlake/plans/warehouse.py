"""The daily warehouse refresh: load, build, test, and stop what depends on a failure.

Relations are built in a fixed order.  Each stored relation is written as a
new version of its table under the run's id (derived from ``as_of``) and
committed only once complete, so:

* every build reads the feeds as they are now and replaces what an earlier build
  of the same run left; unchanged feeds give the same tables and report;
* a refresh that stopped part-way is finished with ``resume``: a journal says which
  refresh stopped, and relations that it committed are reused if no other job has
  stored them since; the rest is built;
* the incremental and history tables start from the state committed *before*
  this run, so each customer extract is applied exactly once.

Bronze relations are views over the raw tables and hold no copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendlake.operators import conform, current, history, star
from spendlake.operators.customers import VALID_TIERS, value_distribution
from spendlake.operators.quality import ROW_LEVEL, Check, evaluate_checks, load_profile, row_counts
from spendlake.plans.inputs import Inputs
from spendlake.sources.storage import materialize_view, rebalance, run_id_for


@dataclass(frozen=True)
class Relation:
    name: str
    reads: tuple[str, ...]
    layer: str | None  # None: a view, not stored
    table: str | None = None
    partition_by: tuple[str, ...] = ()


RELATIONS = [
    Relation("raw.meta_ads_spend", (), "raw", "meta_ads_spend"),
    Relation("raw.google_ads_spend", (), "raw", "google_ads_spend"),
    Relation("raw.customers", (), "raw", "customers"),
    Relation("channel_mapping", (), "bronze", "channel_mapping"),
    Relation("br_meta__spend", ("raw.meta_ads_spend",), None),
    Relation("br_google__spend", ("raw.google_ads_spend",), None),
    Relation("br_app__customers", ("raw.customers",), None),
    Relation("stg_spend", ("br_meta__spend", "br_google__spend"), "silver", "stg_spend"),
    Relation("stg_customers", ("br_app__customers",), "silver", "stg_customers"),
    Relation("snap_customers", ("raw.customers",), "snapshots", "snap_customers"),
    Relation("dim_date", (), "gold", "dim_date"),
    Relation("dim_campaign", ("stg_spend",), "gold", "dim_campaign"),
    Relation("fct_daily_spend", ("stg_spend",), "gold", "fct_daily_spend", ("date_key",)),
    Relation(
        "agg_channel_performance",
        ("fct_daily_spend", "dim_campaign", "dim_date", "channel_mapping"),
        "gold",
        "agg_channel_performance",
    ),
]
RELATION_BY_NAME = {r.name: r for r in RELATIONS}

# Id column whose distinct values each spend load reports.
LOAD_KEYS = {"raw.meta_ads_spend": "campaign_id", "raw.google_ads_spend": "ad_group_id"}


def _not_null(table: str, *cols: str) -> list[Check]:
    return [Check(table, c, "not_null") for c in cols]


# The warehouse's declared data tests: 26 not-null, 4 unique, 2 accepted
# values, 2 relationships, one expression and one custom spend test.
WAREHOUSE_CHECKS: list[Check] = [
    *_not_null("raw.meta_ads_spend", "campaign_id", "date", "spend_cents"),
    *_not_null("raw.google_ads_spend", "ad_group_id", "report_date"),
    *_not_null("raw.customers", "customer_id"),
    *_not_null("stg_spend", "campaign_id", "spend_date", "platform", "spend_usd", "impressions", "clicks"),
    Check("stg_spend", "platform", "accepted_values", values=("meta", "google")),
    *_not_null("stg_customers", "customer_id", "email", "plan_tier"),
    Check("stg_customers", "customer_id", "unique"),
    Check("stg_customers", "plan_tier", "accepted_values", values=VALID_TIERS),
    *_not_null("dim_campaign", "campaign_key", "campaign_id", "platform"),
    Check("dim_campaign", "campaign_key", "unique"),
    *_not_null("dim_date", "date_key"),
    Check("dim_date", "date_key", "unique"),
    *_not_null("fct_daily_spend", "spend_key", "campaign_key", "date_key", "spend_usd"),
    Check("fct_daily_spend", "spend_key", "unique"),
    Check("fct_daily_spend", "campaign_key", "relationships", parent=("dim_campaign", "campaign_key")),
    Check("fct_daily_spend", "date_key", "relationships", parent=("dim_date", "date_key")),
    Check("fct_daily_spend", "spend_usd", "expression", predicate="spend_usd >= 0"),
    Check("fct_daily_spend", "spend_usd", "non_negative_spend"),
    *_not_null("agg_channel_performance", "date_day", "platform", "total_spend_usd"),
]

REPORT_SCHEMA = "relation string, rows bigint, failures bigint, status string"


class WarehouseBuild:
    """Builds the warehouse relations of one run into ``inputs.warehouse``."""

    def __init__(self, inputs: Inputs, resume: bool = False):
        self.inputs = inputs
        self.spark = inputs.spark
        self.wh = inputs.warehouse
        self.run_id = run_id_for(inputs.as_of)
        self._built: dict[str, DataFrame] = {}
        self._counted: dict[str, dict[str, int]] = {}  # row_counts of the relations that this build has written
        self._refresh = self.wh.stopped_refresh(self.run_id) if resume else None

    # -- building ---------------------------------------------------------------
    def _reusable(self, layer: str, table: str) -> bool:
        """Whether the refresh that is being resumed was the last to commit the table."""
        own = [c for c in self.wh.commits(layer, table) if c.run_id == self.run_id]
        return self._refresh is not None and bool(own) and own[-1].writer == self._refresh

    def _compute(self, name: str) -> DataFrame:
        i = self.inputs
        if name == "raw.meta_ads_spend":
            return conform.stamp_load_time(i.meta_raw(), i.as_of)
        if name == "raw.google_ads_spend":
            return conform.stamp_load_time(i.google_raw(), i.as_of)
        if name == "raw.customers":
            return conform.move_load_time_last(i.customers_raw())
        if name == "channel_mapping":
            return i.channel_mapping()
        if name == "br_meta__spend":
            return conform.conform_meta_spend(self.relation("raw.meta_ads_spend"), i.as_of)
        if name == "br_google__spend":
            return conform.conform_google_spend(self.relation("raw.google_ads_spend"), i.as_of)
        if name == "br_app__customers":
            return conform.conform_customers(self.relation("raw.customers"), i.as_of)
        if name == "stg_spend":
            return conform.stg_spend_union(self.relation("br_meta__spend"), self.relation("br_google__spend"))
        if name == "stg_customers":
            previous = self.wh.latest_run("silver", "stg_customers", before=self.run_id)
            target = self.wh.read("silver", "stg_customers", previous) if previous else None
            batch = self.relation("br_app__customers").drop("_bronze_loaded_at")
            return history.incremental_upsert(target, batch, "customer_id", "_loaded_at")
        if name == "dim_date":
            return star.dim_date(self.spark)
        if name == "dim_campaign":
            return star.dim_campaign(self.relation("stg_spend"))
        if name == "fct_daily_spend":
            # Days are gathered for the partitioned write before each row gets its two long keys.
            return star.fct_daily_spend(rebalance(self.relation("stg_spend"), "spend_date"))
        if name == "agg_channel_performance":
            return star.agg_channel_performance(
                self.relation("fct_daily_spend"), self.relation("dim_campaign"), self.relation("dim_date"), self.relation("channel_mapping")
            )
        raise KeyError(name)

    def relation(self, name: str) -> DataFrame:
        """The relation for this run, built and stored once per build."""
        if name in self._built:
            return self._built[name]
        rel = RELATION_BY_NAME[name]
        if name == "snap_customers":
            df = self._snapshot()
        elif rel.layer is None:
            df = materialize_view(self._compute(name), name)
        elif self._reusable(rel.layer, rel.table):
            df = self.wh.read(rel.layer, rel.table, self.run_id, columns=self._columns(name))
            if not self._reusable("ops", f"load_report_{rel.table}"):
                self._report_load(name, df)
        else:
            counting = Observation()
            counts = counting, row_counts(self.checks_for(name))
            df = self.wh.write(self._compute(name), rel.layer, rel.table, self.run_id, rel.partition_by, gather=False, counts=counts)
            self._counted[name] = counting.get
            self._report_load(name, df)
        self._built[name] = df
        return df

    def _report_load(self, name: str, stored: DataFrame) -> None:
        """What each raw load reports: rows and distinct ids, or rows per plan tier."""
        if name in LOAD_KEYS:
            report = load_profile(stored, LOAD_KEYS[name])
        elif name == "raw.customers":
            report = value_distribution(stored, "plan_tier")
        else:
            return
        table = RELATION_BY_NAME[name].table
        self.wh.write(report, "ops", f"load_report_{table}", self.run_id)

    def load_report(self, name: str) -> DataFrame:
        return self.wh.read("ops", f"load_report_{RELATION_BY_NAME[name].table}", self.run_id)

    def _columns(self, name: str):
        return star.FACT_COLUMNS if name == "fct_daily_spend" else None

    def _snapshot(self) -> DataFrame:
        """Type 2 history, stored per run: versions closed by the run plus all open versions.

        Each run writes one folder partitioned by ``state`` (open or closed).  The history is
        the closed part of every committed run up to this one and the open
        part of this run, so closed versions are written once and never again.
        """
        wh, run = self.wh, self.run_id
        if not self._reusable("snapshots", "snap_customers"):
            previous = wh.latest_run("snapshots", "snap_customers", before=run)
            open_prev = None
            if previous:
                open_prev = wh.read("snapshots", "snap_customers", previous).where(F.col("state") == "open").drop("state")
            mark = history.high_water_mark(open_prev, "valid_from")
            result = history.scd2_merge(open_prev, self.relation("raw.customers"), applied_mark=mark)
            wh.write(result.conflicts, "quarantine", "snap_customers_conflicts", run)
            versions = result.closed.unionByName(result.open).withColumn("state", F.when(F.col("valid_to").isNull(), "open").otherwise("closed"))
            wh.write(versions.select(*history.HISTORY_COLUMNS, "state"), "snapshots", "snap_customers", run, ("state",), gather=False)
            result.release()
        return self.snapshot_history()

    def snapshot_history(self) -> DataFrame:
        runs = [r for r in self.wh.committed_runs("snapshots", "snap_customers") if r <= self.run_id]
        stored = self.wh.read_runs("snapshots", "snap_customers", runs)
        kept = stored.where((F.col("state") == "closed") | (F.col("run") == self.run_id))
        return kept.select(*history.HISTORY_COLUMNS)

    # -- current spend -----------------------------------------------------------
    def current_spend(self) -> DataFrame:
        """The current spend table of this run, built once and read by every report.

        Rows with a null key, and those of keys whose newest delivery conflicts, go to
        tables of their own in the quarantine.
        """
        if "spend_current" not in self._built:
            wh, run = self.wh, self.run_id
            if self._reusable("silver", "spend_current"):
                stored = wh.read("silver", "spend_current", run)
            else:
                deliveries = self.inputs.deliveries()
                null_key = F.col("campaign_id").isNull() | F.col("spend_date").isNull()
                wh.write(deliveries.where(null_key), "quarantine", "spend_null_keys", run)
                merged = current.delivery_frontier(deliveries).persist(StorageLevel.MEMORY_AND_DISK)
                stored = wh.write(merged.where("not conflict").select(*current.CURRENT_COLUMNS), "silver", "spend_current", run)
                wh.write(merged.where("conflict").select(*current.CURRENT_COLUMNS), "quarantine", "spend_conflicts", run)
                merged.unpersist()
            self._built["spend_current"] = stored
        return self._built["spend_current"]

    # -- testing ----------------------------------------------------------------
    def checks_for(self, name: str) -> list[Check]:
        return [c for c in WAREHOUSE_CHECKS if c.table == name]

    def quality_report(self) -> DataFrame:
        """All declared tests over this run's relations (building any that are missing)."""
        tables = {name: self.relation(name) for name in dict.fromkeys(c.table for c in WAREHOUSE_CHECKS)}
        return evaluate_checks(self.spark, tables, WAREHOUSE_CHECKS, self._counted)

    # -- the run ------------------------------------------------------------------
    def refresh(self, stop_after: str | None = None) -> DataFrame:
        """Build and test every relation in order; skip dependants of failed tests.

        ``stop_after`` ends the run after that relation (used to exercise
        restarts).  Returns one row per relation: rows, failures, status.
        """
        self._refresh = self._refresh or self.wh.begin_refresh(self.run_id)
        self.wh.writer = self._refresh
        try:
            return self._run(stop_after)
        finally:
            self.wh.writer = None

    def _run(self, stop_after: str | None) -> DataFrame:
        blocked: set[str] = set()
        report = []
        for rel in RELATIONS:
            if any(dep in blocked for dep in rel.reads):
                blocked.add(rel.name)
                report.append((rel.name, None, None, "skipped"))
                continue
            df = self.relation(rel.name)
            rows = self._counted[rel.name]["rows"] if rel.name in self._counted else df.count()
            checks = self.checks_for(rel.name)
            failures = 0
            if checks:
                tables = {rel.name: df}
                for c in checks:
                    if c.parent:
                        tables[c.parent[0]] = self.relation(c.parent[0])
                # One query for all row-level checks and one for each other, so that their shuffles don't add up.
                parts = [[c for c in checks if c.kind in ROW_LEVEL], *[[c] for c in checks if c.kind not in ROW_LEVEL]]
                failures = sum(r.failures for part in parts if part for r in evaluate_checks(self.spark, tables, part, self._counted).collect())
            if failures:
                blocked.add(rel.name)
            report.append((rel.name, rows, failures, "fail" if failures else "pass"))
            if stop_after == rel.name:
                break
        out = self.spark.createDataFrame(report, REPORT_SCHEMA)
        if stop_after:
            return out
        return self.wh.write(out, "ops", "refresh_report", self.run_id)

    # -- partial rebuilds ---------------------------------------------------------
    def refresh_fact_partitions(self, start: str, end: str) -> DataFrame:
        """Rebuild the stored fact for days ``start``..``end`` only, from this run's staged spend.

        The rows derived from the staged spend of those days are committed as
        the new content of the range in the newest stored fact.  All other
        days, rows with a null date included, keep their files; a day without
        staged rows becomes empty.  A stop before the commit changes nothing.
        With no stored fact yet, the whole fact is built first.
        """
        fact_run = self.wh.latest_run("gold", "fct_daily_spend")
        if fact_run is None:
            self.relation("fct_daily_spend")
            fact_run = self.run_id
        staged = self.relation("stg_spend").where(F.col("spend_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        rows = star.fct_daily_spend(staged).select(*star.FACT_COLUMNS)
        return self.wh.write(rows, "gold", "fct_daily_spend", fact_run, ("date_key",), replaces=("date_key", start, end))
