"""Published jobs, one per report or table, each taking ``(spark, input_dir)``.

Each job reads the feed tables in ``input_dir`` and returns its result as a
DataFrame.  Jobs that maintain a warehouse table write it first, into the
warehouse built from that folder (see :class:`spendlake.sources.Warehouse`),
and return the stored table.  Jobs that need a load time use
:data:`~spendlake.plans.inputs.DEFAULT_AS_OF` so that reruns are identical.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import analytics, customers, current, finance, history, marts, quality, spend_checks, star
from spendlake.plans import clean, retention, revisions
from spendlake.plans.inputs import Inputs
from spendlake.plans.warehouse import WarehouseBuild
from spendlake.streaming import customers as customer_stream
from spendlake.streaming import spend as spend_stream
from spendlake.sources import schemas
from spendlake.sources.feeds import CUSTOMER_EXTRACTS, CUSTOMER_FEED, GOOGLE_FEED, META_FEED, table_path
from spendlake.sources.storage import Warehouse, run_id_for

# A moment inside the customer extract period, used by the point-in-time report.
DEFAULT_AS_OF_CUSTOMERS = "2024-02-05 12:00:00"
# Range rebuilt by the partition refresh job: one month of late or restated days.
DEFAULT_REFRESH_RANGE = ("2024-03-01", "2024-03-31")

# Missed refreshes that the catch-up job makes up for: within, after and long after the customer extracts.
CATCH_UP_TIMES = ("2024-02-05 07:00:00", "2024-02-12 07:00:00", "2025-06-30 07:00:00")
# Runs of the renewed channel mart: three days in a row, one after a break, and one over everything.
REVISION_TIMES = ("2024-07-01 07:00:00", "2024-07-02 07:00:00", "2024-07-03 07:00:00", "2024-07-08 07:00:00", "2025-06-30 07:00:00")

# The morning whose recent spend is completed: with settled days before it.
COMPLETION_AS_OF = "2024-10-01 07:00:00"


def _build(spark: SparkSession, input_dir: str) -> WarehouseBuild:
    return WarehouseBuild(Inputs(spark, input_dir))


# ---------------------------------------------------------------- raw layer


def raw_meta_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace raw.meta_ads_spend with the Meta feed, stamped with one load time."""
    return _build(spark, input_dir).relation("raw.meta_ads_spend")


def raw_google_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace raw.google_ads_spend with the Google feed, under its own column names."""
    return _build(spark, input_dir).relation("raw.google_ads_spend")


def raw_customers_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace raw.customers, keeping the feed's load time parsed and moved last."""
    return _build(spark, input_dir).relation("raw.customers")


def channel_mapping_seed_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the stored platform-to-channel lookup."""
    return _build(spark, input_dir).relation("channel_mapping")


def raw_load_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each load reports: rows and distinct ids of the spend feeds."""
    i = Inputs(spark, input_dir)
    return spend_checks.feed_load_profile(i.meta_raw(), i.google_raw())


def feed_load_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and distinct campaign or ad group ids per spend feed."""
    return raw_load_report(spark, input_dir)


def plan_tier_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per extract and exact plan tier value, as reported with each customer load."""
    return customers.plan_tier_distribution(Inputs(spark, input_dir).customers_raw())


# ---------------------------------------------------------------- bronze and silver


def bronze_meta_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """The Meta bronze view over the stored raw table."""
    return _build(spark, input_dir).relation("br_meta__spend")


def bronze_google_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """The Google bronze view over the stored raw table."""
    return _build(spark, input_dir).relation("br_google__spend")


def bronze_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """The customer bronze view over the stored raw table."""
    return _build(spark, input_dir).relation("br_app__customers")


def stg_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the silver staged spend: both conformed feeds stacked, every row kept."""
    return _build(spark, input_dir).relation("stg_spend")


def stg_customers_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Advance the silver customer table by incremental upsert over the extracts."""
    return _build(spark, input_dir).relation("stg_customers")


def spend_latest_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current spend: the latest delivered row per platform, campaign and day.

    The merge state (current rows plus the rows of conflicting keys, flagged)
    is computed once per run and stored; the current table and the
    conflicting keys are filters of it.  Rows with a null key are written to
    the quarantine.
    """
    return _build(spark, input_dir).current_spend()


def _current(spark: SparkSession, input_dir: str) -> DataFrame:
    return _build(spark, input_dir).current_spend()


# ---------------------------------------------------------------- history


def snap_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Type 2 customer history replayed over every extract (stored closed and open parts)."""
    return _build(spark, input_dir).relation("snap_customers")


def customers_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each customer's version valid at a fixed moment of the extract period."""
    return history.history_as_of(snap_customers(spark, input_dir), DEFAULT_AS_OF_CUSTOMERS)


def snapshot_integrity_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Integrity violations of the stored customer history (none when correct)."""
    return history.snapshot_integrity(snap_customers(spark, input_dir))


def tier_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan tier moves between consecutive customer versions."""
    return history.tier_transitions(snap_customers(spark, input_dir))


def customer_tier_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers per plan tier at each extract, with upgrades and downgrades since the previous extract."""
    build = _build(spark, input_dir)
    times = customers.with_extract_time(build.inputs.customers_raw()).where(F.col("loaded_at").isNotNull()).select("loaded_at")
    return history.tier_funnel(build.relation("snap_customers"), times)


def signup_cohort_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current customers per sign-up month and stored plan tier."""
    return customers.signup_cohort_tiers(stg_customers_incremental(spark, input_dir))


def customers_missing_from_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers absent from the latest extract, with the last extract holding them."""
    return customers.missing_from_latest(Inputs(spark, input_dir).customers_raw())


def customer_extract_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each customer extract against the previous one."""
    return customers.extract_changes(Inputs(spark, input_dir).customers_raw())


def duplicate_customer_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer ids occurring more than once in one extract."""
    return customers.duplicate_keys(Inputs(spark, input_dir).customers_raw())


def customers_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write customer rows breaking the customer tests (with reasons) and the clean rest.

    Both outputs come from one pass: every row is labelled once and stored in
    one table partitioned by ``outcome``; the quarantined rows and the clean
    complement are its two partitions.
    """
    inputs = Inputs(spark, input_dir)
    labelled = customers.label_customer_rows(inputs.customers_raw())
    stored = _write_split(inputs, labelled, "customers_split")
    return customers.quarantined_customers(stored.where("outcome = 'quarantined'"))


def _write_split(inputs: Inputs, labelled: DataFrame, name: str) -> DataFrame:
    outcome = F.when(F.size("reasons") > 0, "quarantined").otherwise("clean")
    return inputs.warehouse.write(labelled.withColumn("outcome", outcome), "quarantine", name, run_id_for(inputs.as_of), ("outcome",), gather=False)


def approx_customers_per_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated distinct customers per extract and plan tier."""
    return customers.approx_customers_per_tier(Inputs(spark, input_dir).customers_raw())


# ---------------------------------------------------------------- star schema


def dim_campaign(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the gold campaign dimension."""
    return _build(spark, input_dir).relation("dim_campaign")


def fct_daily_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the gold daily spend fact (stored by day)."""
    return _build(spark, input_dir).relation("fct_daily_spend")


def agg_channel_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the gold channel-performance mart."""
    return _build(spark, input_dir).relation("agg_channel_performance")


def channel_performance_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """The channel mart as one lazy plan, without writing anything."""
    return Inputs(spark, input_dir).agg_channel_performance()


def fct_daily_spend_partition_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild one month of the stored fact, leaving other days untouched."""
    start, end = DEFAULT_REFRESH_RANGE
    return _build(spark, input_dir).refresh_fact_partitions(start, end)


def spend_date_spine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every day spanned by the spend dates of both feeds."""
    i = Inputs(spark, input_dir)
    return analytics.spend_date_spine(i.meta_raw(), i.google_raw())


# ---------------------------------------------------------------- reports over current spend


def agg_channel_performance_current(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily channel performance over current spend: each campaign-day counted once at its latest values."""
    build = _build(spark, input_dir)
    return marts.daily_channel_performance(build.current_spend(), build.inputs.channel_mapping())


def mart_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Renew the channel mart after each of several runs' deliveries, and return how its figures changed."""
    inputs = Inputs(spark, input_dir)
    return revisions.mart_revisions(inputs, inputs.warehouse, REVISION_TIMES)


def channel_weekly_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend, reach and ratios per platform and ISO week over current spend, with channel labels."""
    build = _build(spark, input_dir)
    return marts.weekly_channel_performance(build.current_spend(), build.inputs.channel_mapping())


def channel_monthly_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend, reach and ratios per platform and calendar month over current spend, with channel labels."""
    build = _build(spark, input_dir)
    return marts.monthly_channel_performance(build.current_spend(), build.inputs.channel_mapping())


def campaign_lifetime_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lifetime totals, active days, latest name and ratios per campaign over current spend."""
    return marts.campaign_lifetime(_current(spark, input_dir))


def campaign_dimension_current(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per platform and campaign over current spend, with its latest name and a single key."""
    return marts.campaign_dimension_current(_current(spark, input_dir))


def top_campaigns_by_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten highest-spending campaigns per platform and month over current spend."""
    return marts.top_campaigns_by_spend(_current(spark, input_dir))


def campaign_daily_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each campaign-day's spend beside the campaign's previous active day, for pacing."""
    return analytics.campaign_daily_change(_current(spark, input_dir))


def rolling_7day_channel_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trailing seven-day spend, reach, active campaigns and ratios per platform and day."""
    return analytics.rolling_7day_channel_spend(_current(spark, input_dir))


def campaign_spend_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Campaign-days whose spend departs by more than three standard deviations from the previous 28 days."""
    return analytics.campaign_spend_anomalies(_current(spark, input_dir))


def campaign_gap_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days inside each campaign's active span for which no spend row was delivered."""
    return analytics.campaign_gap_days(_current(spark, input_dir))


def channel_zero_spend_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days of each platform's active span with no spend at all."""
    return analytics.channel_zero_spend_days(_current(spark, input_dir))


def approx_active_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated distinct active campaigns per platform and day, from mergeable sketches."""
    return analytics.approx_active_campaigns(_current(spark, input_dir))


def cpc_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of row cost per click per platform and month."""
    return analytics.cpc_percentiles(_current(spark, input_dir))


def channel_spend_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily spend forecast per platform for the next four weeks, for budget pacing."""
    return analytics.channel_spend_forecast(_current(spark, input_dir))


def spend_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Campaign-days whose numbers a later delivery restated, with first and latest spend."""
    return current.restatements(Inputs(spark, input_dir).deliveries())


def month_close_true_up(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each month's spend as booked at its close against its spend now, for corrections of the booked amounts."""
    return finance.month_close_true_up(Inputs(spark, input_dir).deliveries())


def recent_spend_completion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expected final spend of recent days, for which rows and corrections are still to come."""
    return finance.recent_spend_completion(Inputs(spark, input_dir).deliveries(), COMPLETION_AS_OF)


def customer_stay_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """How long customers of each referral source and plan tier stay."""
    return customers.stay_by_source(Inputs(spark, input_dir).customers_raw())


def customer_acquisition_cost(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly spend per platform for each customer that its advertising brought in."""
    build = _build(spark, input_dir)
    times = customers.with_extract_time(build.inputs.customers_raw())
    return finance.customer_acquisition_cost(build.current_spend(), build.relation("stg_customers"), times)


def budget_reallocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """A split of the coming month's budget over campaigns, from how their clicks respond to spend."""
    return finance.budget_reallocation(_current(spark, input_dir))


# ---------------------------------------------------------------- checks


def _sources(inputs: Inputs):
    spend_warn, spend_error = quality.SPEND_FRESHNESS
    cust_warn, cust_error = quality.CUSTOMER_FRESHNESS
    parsed = customers.with_extract_time(inputs.customers_raw())
    return [
        (quality.FreshnessRule("meta_ads_spend", spend_warn, spend_error), inputs.meta_raw(), "extracted_at"),
        (quality.FreshnessRule("google_ads_spend", spend_warn, spend_error), inputs.google_raw(), "extracted_at"),
        (quality.FreshnessRule("customers", cust_warn, cust_error), parsed, "loaded_at"),
    ]


def source_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Age of each source's newest load, graded pass, warn or error against its limits."""
    inputs = Inputs(spark, input_dir)
    return quality.source_freshness(_sources(inputs), inputs.as_of)


def freshness_breach_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Periods in which each source exceeded its freshness limits, from gaps between deliveries."""
    return quality.breach_periods(_sources(Inputs(spark, input_dir)))


def freshness_refresh_decision(spark: SparkSession, input_dir: str, level: str = "error") -> DataFrame:
    """Decide from freshness whether to refresh; run the daily refresh or record a skip."""
    inputs = Inputs(spark, input_dir)
    decision = quality.refresh_decision(quality.source_freshness(_sources(inputs), inputs.as_of), level)
    row = decision.first()
    wh = inputs.warehouse
    if row.needs_refresh:
        WarehouseBuild(inputs).refresh()
        reason = f"{row.stale_sources} source(s) at or above {level}: refresh started"
    else:
        reason = f"no source at or above {level}: refresh skipped"
    log = decision.select(F.lit(inputs.as_of).alias("as_of"), F.lit(level).alias("level"), "*", F.lit(reason).alias("reason"))
    wh.append_rows(log, "ops", "refresh_decisions")
    return spark.createDataFrame([(row.needs_refresh, row.stale_sources)], "needs_refresh boolean, stale_sources bigint")


def daily_warehouse_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load, build and test every relation; skip dependants of failed tests."""
    return _build(spark, input_dir).refresh()


def warehouse_refresh_restart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Finish a refresh that stopped part-way, reusing the relations it committed."""
    return WarehouseBuild(Inputs(spark, input_dir), resume=True).refresh()


def clean_warehouse_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh and publish the warehouse from the rows that satisfy its tests, all others set aside."""
    return clean.clean_refresh(Inputs(spark, input_dir), "clean")


def warehouse_catch_up(spark: SparkSession, input_dir: str) -> DataFrame:
    """Make up for missed refreshes in turn, each over what had landed by its time."""
    return clean.catch_up(spark, input_dir, CATCH_UP_TIMES)


def warehouse_version_cleanup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catch up missed refreshes in a warehouse of their own, then remove its outdated table versions."""
    inputs, name = Inputs(spark, input_dir), f"cleaned-{uuid.uuid4()}"
    clean.catch_up(spark, input_dir, CATCH_UP_TIMES, name)
    return retention.remove_outdated(inputs, Warehouse(spark, f"{inputs.warehouse.root}/{name}"), CATCH_UP_TIMES)


def data_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The warehouse's 36 data tests over every relation."""
    return _build(spark, input_dir).quality_report()


def feed_schema_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each feed's columns and types against what the loaders expect, with null counts."""
    i = Inputs(spark, input_dir)
    parts = [
        quality.schema_report(spark, "meta", i.meta_raw(), schemas.META),
        quality.schema_report(spark, "google", i.google_raw(), schemas.GOOGLE),
        quality.schema_report(spark, "customers", i.customers_raw(), schemas.CUSTOMERS),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cast_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feed values the strict conform casts would reject, so a load can be stopped before bronze fails."""
    i = Inputs(spark, input_dir)
    return spend_checks.cast_violations(i.meta_raw(), i.google_raw(), i.customers_raw())


def spend_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write raw spend rows breaking the spend tests (with reasons) and the clean rest, in one pass."""
    inputs = Inputs(spark, input_dir)
    labelled = spend_checks.label_spend_rows(inputs.meta_raw(), inputs.google_raw())
    stored = _write_split(inputs, labelled, "spend_split")
    return spend_checks.quarantined_spend(stored.where("outcome = 'quarantined'"))


def account_delivery_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Newest Meta delivery per advertiser account, graded against the spend freshness limits."""
    inputs = Inputs(spark, input_dir)
    warn, error = quality.SPEND_FRESHNESS
    return spend_checks.account_delivery_freshness(inputs.meta_raw(), inputs.as_of, warn, error)


def raw_exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend rows delivered more than once with identical values."""
    i = Inputs(spark, input_dir)
    return spend_checks.raw_exact_duplicates(i.meta_raw(), i.google_raw())


def late_spend_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spend rows delivered later than the spend freshness error limit after their day ended."""
    i = Inputs(spark, input_dir)
    return spend_checks.late_spend_rows(i.meta_raw(), i.google_raw(), quality.SPEND_FRESHNESS[1])


def null_key_spend_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw spend rows whose tested columns are null, one row per failed column."""
    i = Inputs(spark, input_dir)
    return spend_checks.null_key_spend_rows(i.meta_raw(), i.google_raw())


def cross_platform_id_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ids used on both platforms, which only the platform-qualified key keeps apart."""
    i = Inputs(spark, input_dir)
    return spend_checks.cross_platform_id_collisions(i.meta_raw(), i.google_raw())


def campaign_renames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Campaigns delivered under more than one name, which duplicate the dimension's key."""
    return spend_checks.campaign_renames(Inputs(spark, input_dir).stg_spend())


def duplicate_spend_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact spend keys occurring more than once (repeated or restated rows)."""
    return spend_checks.duplicate_spend_keys(Inputs(spark, input_dir).fct_daily_spend())


def negative_spend_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows with negative spend, the warehouse's custom spend test."""
    return spend_checks.negative_spend_facts(Inputs(spark, input_dir).fct_daily_spend())


def orphan_spend_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows whose date or campaign key has no dimension row."""
    i = Inputs(spark, input_dir)
    stg = i.stg_spend()
    return spend_checks.orphan_spend_facts(star.fct_daily_spend(stg), i.dim_date(), star.dim_campaign(stg))


def invalid_accepted_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Values outside the accepted platform and plan tier lists, one row per value."""
    i = Inputs(spark, input_dir)
    stg_customers = history.incremental_upsert(None, i.bronze_customers().drop("_bronze_loaded_at"))
    return spend_checks.invalid_accepted_values(i.stg_spend(), stg_customers)


def spend_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and spend per platform from raw feeds through fact, current spend and mart."""
    i = Inputs(spark, input_dir)
    stg = i.stg_spend()
    current_rows = WarehouseBuild(i).current_spend()
    return spend_checks.spend_reconciliation(spark, stg, star.fct_daily_spend(stg), current_rows, i.agg_channel_performance())



# ---------------------------------------------------------------- streams


def _feed_paths(input_dir: str):
    return table_path(input_dir, META_FEED), table_path(input_dir, GOOGLE_FEED)


def stream_spend_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream both spend feeds into the silver spend table, exactly once."""
    meta, google = _feed_paths(input_dir)
    return spend_stream.ingest_spend(spark, meta, google, Inputs(spark, input_dir).warehouse)


def stream_spend_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream both spend feeds into the current spend table by key."""
    meta, google = _feed_paths(input_dir)
    return spend_stream.upsert_current_spend(spark, meta, google, Inputs(spark, input_dir).warehouse).current()


def stream_channel_daily_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Running daily totals per platform over streamed current spend."""
    meta, google = _feed_paths(input_dir)
    return spend_stream.maintain_daily_totals(spark, meta, google, Inputs(spark, input_dir).warehouse)


def stream_customer_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream customer extracts into the type 2 history, each once its end marker has arrived."""
    paths = table_path(input_dir, CUSTOMER_FEED), table_path(input_dir, CUSTOMER_EXTRACTS)
    return customer_stream.apply_customer_extracts(spark, *paths, Inputs(spark, input_dir).warehouse).history()
