"""Profiles and checks of stacked customer extracts.

Input is the raw customer table: every extract stacked, ``_loaded_at`` parsed
to ``loaded_at`` where a profile needs the time.  All profiles are
aggregations on (extract, key) pairs; none collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.timestamps import parse_iso_timestamp

VALID_TIERS = ("free", "starter", "growth", "enterprise")


def with_extract_time(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``loaded_at``: the extract time parsed from the raw ``_loaded_at`` text."""
    ts = F.col("_loaded_at")
    parsed = parse_iso_timestamp(ts, strict=strict) if dict(raw.dtypes)["_loaded_at"] == "string" else ts
    return raw.withColumn("loaded_at", parsed.cast("timestamp_ntz"))


def value_distribution(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Rows per exact non-null value of ``col`` (within ``by`` groups)."""
    by = by or []
    return df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count("*").cast("bigint").alias("n"))


def plan_tier_distribution(raw: DataFrame) -> DataFrame:
    """Rows per extract and exact plan tier text, repeats and duplicate keys included."""
    timed = with_extract_time(raw).where(F.col("loaded_at").isNotNull())
    return value_distribution(timed, "plan_tier", ["loaded_at"]).select("loaded_at", "plan_tier", "n")


def approx_customers_per_tier(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per extract and plan tier, from mergeable HLL sketches.

    A sketch per group is built map-side and merged after the shuffle, so the
    cost does not grow with the number of distinct ids.  Small groups are
    counted exactly by the sketch's list mode; ``lg_config_k = 14`` keeps the
    relative standard error near 0.8 %.
    """
    timed = with_extract_time(raw).where(F.col("loaded_at").isNotNull() & F.col("plan_tier").isNotNull())
    return timed.groupBy("loaded_at", "plan_tier").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))).cast("bigint").alias("customers_approx")
    )


def stay_by_source(raw: DataFrame) -> DataFrame:
    """How long customers stay, by the referral source and plan tier that they have meanwhile.

    A customer in an extract is observed until the next extract. They left if no later extract holds
    them; a gap in between is no departure. If a customer's rows in one extract name different
    sources or tiers, that time is left out. Repeated rows change nothing.
    """
    rows = with_extract_time(raw).where(F.col("loaded_at").isNotNull())
    times = rows.select("loaded_at").distinct()  # one row for each extract
    spans = times.select("loaded_at", F.lead("loaded_at").over(Window.orderBy("loaded_at")).alias("until"))
    held = F.struct("referral_source", "plan_tier")
    seen = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "loaded_at").agg(F.min(held).alias("held"), F.max(held).alias("other"))
    last = F.max("loaded_at").over(Window.partitionBy("customer_id"))
    observed = seen.withColumn("last", last).where(F.col("held").eqNullSafe(F.col("other"))).join(spans.where("until IS NOT NULL"), "loaded_at")
    seconds = F.sum((F.col("until") - F.col("loaded_at")).cast("interval second").cast("decimal(20,6)"))
    per_customer = observed.groupBy("customer_id", "held").agg(seconds.alias("seconds"), F.count_if(F.col("loaded_at") == F.col("last")).alias("left"))
    sums = per_customer.groupBy("held").agg(
        F.count("*").alias("customers"), (F.sum("seconds").cast("double") / 86400).alias("customer_days"), F.sum("left").alias("left_customers")
    )
    return sums.select(
        "held.*", "customers", "customer_days", "left_customers", F.when(F.col("left_customers") > 0, F.col("customer_days") / F.col("left_customers")).alias("expected_stay_days")
    )


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys occurring more than once in one extract, with their number of distinct rows."""
    timed = with_extract_time(raw).where(F.col("loaded_at").isNotNull() & F.col("customer_id").isNotNull())
    per_row = timed.groupBy(*raw.columns, "loaded_at").agg(F.count("*").alias("copies"))
    per_key = per_row.groupBy("loaded_at", "customer_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.count("*").cast("bigint").alias("n_distinct_rows")
    )
    return per_key.where(F.col("n_rows") > 1)


def missing_from_latest(raw: DataFrame) -> DataFrame:
    """Keys seen in some extract but not in the latest, with the last extract holding them."""
    timed = with_extract_time(raw).where(F.col("loaded_at").isNotNull())
    latest = timed.agg(F.max("loaded_at")).scalar()
    per_key = timed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("loaded_at").alias("last_loaded_at"))
    return per_key.where(F.col("last_loaded_at") < latest)


def extract_changes(raw: DataFrame) -> DataFrame:
    """Each extract against the previous one: rows, keys, new, dropped and changed keys.

    Extracts are numbered by a window over the distinct extract times (one row
    per extract).  Every key-level figure derives from one deduplicated set of
    (key, extract, tier, e-mail) rows, so the raw table is read twice in all.
    Changed keys compare the sets of distinct (tier, email) pairs without
    collecting them: two sets are equal when both have as many elements as
    their intersection, found by a null-safe equi-join.
    """
    timed = with_extract_time(raw).where(F.col("loaded_at").isNotNull())
    extracts = timed.groupBy("loaded_at").agg(F.count("*").cast("bigint").alias("rows"))
    numbered = extracts.withColumn("idx", F.row_number().over(Window.orderBy("loaded_at")))
    idx = numbered.select("loaded_at", "idx")

    pairs = (
        timed.where(F.col("customer_id").isNotNull())
        .select("customer_id", "loaded_at", "plan_tier", "email")
        .distinct()
        .join(idx, "loaded_at")
        .drop("loaded_at")
    )
    sizes = pairs.groupBy("customer_id", "idx").agg(F.count("*").alias("n"))
    distinct_keys = sizes.groupBy("idx").agg(F.count("*").alias("distinct_keys"))
    first_seen = sizes.groupBy("customer_id").agg(F.min("idx").alias("idx")).groupBy("idx").agg(F.count("*").alias("new_keys"))
    previous = sizes.select("customer_id", (F.col("idx") + 1).alias("idx"), F.col("n").alias("n_prev"))
    dropped = previous.join(sizes, ["customer_id", "idx"], "left_anti").groupBy("idx").agg(F.count("*").alias("dropped_keys"))

    prev_pairs = pairs.select(
        F.col("customer_id").alias("p_id"), (F.col("idx") + 1).alias("p_idx"), F.col("plan_tier").alias("p_tier"), F.col("email").alias("p_email")
    )
    common = (
        pairs.join(
            prev_pairs,
            (F.col("customer_id") == F.col("p_id"))
            & (F.col("idx") == F.col("p_idx"))
            & F.col("plan_tier").eqNullSafe(F.col("p_tier"))
            & F.col("email").eqNullSafe(F.col("p_email")),
        )
        .groupBy("customer_id", "idx")
        .agg(F.count("*").alias("n_common"))
    )
    both = sizes.join(previous, ["customer_id", "idx"]).join(common, ["customer_id", "idx"], "left")
    shared = F.coalesce("n_common", F.lit(0))
    changed = both.where((F.col("n") != shared) | (F.col("n_prev") != shared)).groupBy("idx").agg(F.count("*").alias("changed_keys"))
    report = numbered
    for part in (distinct_keys, first_seen, dropped, changed):
        report = report.join(part, "idx", "left")
    return report.select(
        "loaded_at",
        "rows",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("distinct_keys", "new_keys", "dropped_keys", "changed_keys")],
    )


def signup_cohort_tiers(stg_customers: DataFrame) -> DataFrame:
    """Distinct customers per sign-up month and stored plan tier (nulls and invalid tiers included)."""
    keyed = stg_customers.where(F.col("customer_id").isNotNull())
    cohorts = keyed.select(F.trunc("signup_date", "month").alias("cohort_month"), "plan_tier", "customer_id").distinct()
    return cohorts.groupBy("cohort_month", "plan_tier").agg(F.count("*").cast("bigint").alias("customers"))


def label_customer_rows(raw: DataFrame) -> DataFrame:
    """Every extract row with ``reasons``: the sorted names of the customer tests it breaks.

    Rules: null key, e-mail, tier or load time; a tier outside the accepted
    list (exact text); and a key occurring more than once in the same
    extract.  Repeated rows keep one labelled row per copy.
    """
    timed = with_extract_time(raw, strict=False)
    dup = (
        timed.where(F.col("customer_id").isNotNull() & F.col("loaded_at").isNotNull())
        .groupBy("customer_id", "loaded_at")
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .select("customer_id", "loaded_at", F.lit(True).alias("_dup"))
    )
    flagged = timed.join(dup, ["customer_id", "loaded_at"], "left")
    rules = [
        ("duplicate_key", F.col("_dup").isNotNull()),
        ("invalid_plan_tier", F.col("plan_tier").isNotNull() & ~F.col("plan_tier").isin(*VALID_TIERS)),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_email", F.col("email").isNull()),
        ("null_loaded_at", F.col("_loaded_at").isNull()),
        ("null_plan_tier", F.col("plan_tier").isNull()),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))
    return flagged.select(*raw.columns, reasons.alias("reasons"))


def quarantined_customers(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.size("reasons") > 0).select(
        "customer_id", F.col("_loaded_at").cast("string").alias("_loaded_at"), "email", "plan_tier", "reasons"
    )


def clean_customers(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.size("reasons") == 0).drop("reasons", "outcome")


def customers_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split extract rows into (quarantined with reasons, clean complement)."""
    labelled = label_customer_rows(raw)
    return quarantined_customers(labelled), clean_customers(labelled)
