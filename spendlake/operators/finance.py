"""Reports for finance and budget planning: month close, spend still to come, acquisition cost and budget split."""

from __future__ import annotations

import datetime as dt
from math import exp, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.ratios import exact_ratio
from spendlake.functions.timestamps import since_epoch, to_ntz
from spendlake.operators.current import DELIVERY_KEY, DELIVERY_VALUES, newest_delivery_bounds, same_values

# The sign-up source that each platform's advertising brings in.
PAID_SOURCES = {"meta": "paid_social", "google": "paid_search"}


def month_close_true_up(deliveries: DataFrame, close_days: int = 3) -> DataFrame:
    """Each month's spend as booked at its close, beside what later deliveries made of it.

    A month closes ``close_days`` days after the midnight that ends it.  Booked and
    current rows follow the latest-delivery rules, and both come from one aggregation per
    campaign-day: the least and greatest row of the newest delivery, over all
    deliveries and over those landed by the close.  Where the two differ the
    campaign-day is in conflict and doesn't count on that side.
    """
    closed_at = F.date_add(F.last_day("spend_date"), close_days + 1).cast("timestamp_ntz")
    values = [F.col(v) for v in DELIVERY_VALUES]
    newest = F.struct(F.col("extracted_at").alias("t"), F.struct(*values).alias("row"))
    newest_least = F.struct((-since_epoch("extracted_at")).alias("t"), F.struct(*values).alias("row"))
    in_time = F.col("extracted_at") <= F.col("closed_at")
    keyed = deliveries.where(F.col("campaign_id").isNotNull() & F.col("spend_date").isNotNull())
    per_key = keyed.withColumn("closed_at", closed_at).groupBy(*DELIVERY_KEY, "closed_at").agg(
        F.max(newest).alias("hi"),
        F.min(newest_least).alias("lo"),
        F.max(F.when(in_time, newest)).alias("booked_hi"),
        F.min(F.when(in_time, newest_least)).alias("booked_lo"),
    )
    is_current = F.col("hi.row").eqNullSafe(F.col("lo.row"))
    is_booked = F.col("booked_hi").isNotNull() & F.col("booked_hi.row").eqNullSafe(F.col("booked_lo.row"))
    sides = per_key.select(
        "platform",
        F.year("spend_date").alias("year"),
        F.month("spend_date").alias("month"),
        "closed_at",
        is_current.alias("is_current"),
        is_booked.alias("is_booked"),
        F.when(is_current, F.col("hi.row.spend_usd")).alias("now"),
        F.when(is_booked, F.col("booked_hi.row.spend_usd")).alias("then"),
    ).where("is_current OR is_booked")
    zero = F.lit(0).cast("decimal(14,2)")
    sums = sides.groupBy("platform", "year", "month", "closed_at").agg(
        F.coalesce(F.sum("then").cast("decimal(14,2)"), zero).alias("booked_spend_usd"),
        F.coalesce(F.sum("now").cast("decimal(14,2)"), zero).alias("current_spend_usd"),
        F.count_if(F.col("is_current") & ~F.col("is_booked")).alias("late_campaign_days"),
        F.count_if(F.col("is_current") & F.col("is_booked") & ~F.col("now").eqNullSafe(F.col("then"))).alias("restated_campaign_days"),
    )
    return sums.select(
        "platform",
        "year",
        "month",
        "closed_at",
        "booked_spend_usd",
        "current_spend_usd",
        (F.col("current_spend_usd") - F.col("booked_spend_usd")).cast("decimal(15,2)").alias("true_up_usd"),
        "late_campaign_days",
        "restated_campaign_days",
    )


def recent_spend_completion(deliveries: DataFrame, as_of: str, settled_days: int = 42, reference_days: int = 90) -> DataFrame:
    """Spend of recent days as known at ``as_of``, scaled up by how much earlier days still gained at that age.

    A day's age is the time since the midnight that ended it; after ``settled_days`` its spend counts as final.
    The newest ``reference_days`` settled days tell how much of the final spend was known at each age.

    Deliveries are first reduced to the newest of each campaign-day and day of age, so the
    window over a campaign-day never holds more than ``settled_days`` + 1 rows. What each of them
    adds to the campaign-day's spend can then be summed freely.
    """
    moment = dt.datetime.fromisoformat(as_of)
    days_ago = F.date_diff(F.lit(moment.date()), "spend_date") - 1  # full days since the day ended
    # Age at delivery, in days counted back from the time of day of ``as_of``; earlier ones are known at age 0.
    since_midnight = F.lit(moment - dt.datetime.combine(moment.date(), dt.time()))
    age = (F.col("extracted_at") - F.date_add("spend_date", 1).cast("timestamp_ntz") - since_midnight).cast("interval second").cast("decimal(20,6)")
    settled = F.date_add("spend_date", settled_days + 1).cast("timestamp_ntz")
    known = deliveries.where(
        F.col("campaign_id").isNotNull()
        & F.col("spend_date").between(F.lit(moment.date() - dt.timedelta(days=settled_days + reference_days)), F.lit(moment.date() - dt.timedelta(days=1)))
        & (F.col("extracted_at") <= to_ntz(as_of))
        & (F.col("extracted_at") <= settled)
    ).withColumn("age", F.greatest(F.lit(0), F.ceil(age / 86400).cast("int")))
    newest = newest_delivery_bounds(known, [*DELIVERY_KEY, "age"])
    spend = F.when(same_values(), F.coalesce("hi.spend_usd", F.lit(0).cast("decimal(12,2)"))).otherwise(F.lit(0).cast("decimal(12,2)"))
    before = F.lag("spend", 1).over(Window.partitionBy(*DELIVERY_KEY).orderBy("age"))
    gains = newest.select(*DELIVERY_KEY, "age", spend.alias("spend")).withColumn("gain", F.col("spend") - F.coalesce(before, F.lit(0)))
    # Recent days need their sum alone, settled ones the sums of all together at each age.
    recent = days_ago < settled_days
    sums = gains.groupBy("platform", F.when(recent, F.col("spend_date")).alias("spend_date"), F.when(~recent, F.col("age")).alias("age")).agg(F.sum("gain").alias("gain"))

    spark = deliveries.sparkSession
    platforms = spark.createDataFrame([(name,) for name in PAID_SOURCES], "platform string")
    ages = platforms.crossJoin(spark.range(settled_days + 1).select(F.col("id").cast("int").alias("age")))  # a few rows for each platform
    by_age = Window.partitionBy("platform").orderBy("age")
    curve = ages.join(sums.where("age IS NOT NULL").drop("spend_date"), ["platform", "age"], "left").select(
        "platform",
        "age",
        F.coalesce(F.sum("gain").over(by_age), F.lit(0)).cast("double").alias("known"),
        F.coalesce(F.sum("gain").over(Window.partitionBy("platform")), F.lit(0)).cast("double").alias("final"),
    )
    factor = F.when(F.col("known") > 0, F.col("final") / F.col("known"))
    rows = curve.where(F.col("age") < settled_days).select("platform", F.date_sub(F.lit(moment.date()), F.col("age") + 1).alias("spend_date"), factor.alias("completion_factor"))
    spent = sums.where("spend_date IS NOT NULL").select("platform", "spend_date", "gain")
    known_spend = F.coalesce("gain", F.lit(0)).cast("decimal(14,2)")
    return rows.join(spent, ["platform", "spend_date"], "left").select(
        "platform",
        "spend_date",
        known_spend.alias("known_spend_usd"),
        "completion_factor",
        (known_spend.cast("double") * F.col("completion_factor")).alias("expected_spend_usd"),
    )


def customer_acquisition_cost(current_spend: DataFrame, stored_customers: DataFrame, extract_times: DataFrame) -> DataFrame:
    """Monthly spend per platform over the customers who signed up through its advertising.

    Days after the newest of ``extract_times`` (column ``loaded_at``) are left out
    on both sides, as their sign-ups aren't known yet.  A customer counts once per
    platform and month, however many rows are stored.
    """
    known_until = extract_times.agg(F.max("loaded_at").cast("date")).scalar()
    platform = F.lit(None).cast("string")
    for name, source in PAID_SOURCES.items():
        platform = F.when(F.col("referral_source") == source, name).otherwise(platform)

    def monthly(df: DataFrame, day: str) -> DataFrame:
        return df.where(F.col(day) <= known_until).withColumns({"year": F.year(day), "month": F.month(day)})

    month = ["platform", "year", "month"]
    spend = monthly(current_spend, "spend_date").groupBy(*month).agg(F.sum("spend_usd").cast("decimal(14,2)").alias("total_spend_usd"))
    signed_up = monthly(stored_customers.withColumn("platform", platform).where("platform IS NOT NULL"), "signup_date")
    customers = signed_up.groupBy(*month).agg(F.count_distinct("customer_id").alias("new_customers"))
    cost = exact_ratio("total_spend_usd", "new_customers", scale=2, precision=14, num_scale=2)
    return (
        spend.join(customers, month, "left")
        .withColumn("new_customers", F.coalesce("new_customers", F.lit(0).cast("bigint")))
        .select(*month, "total_spend_usd", "new_customers", F.when(F.col("new_customers") > 0, cost).alias("cac_usd"))
    )


def best_budgets(platforms: dict[str, tuple[float, float, float]], days: int) -> dict[str, float]:
    """The budget of each platform at which one more dollar brings equally many clicks on all.

    A platform comes with the sum of its campaigns' weights, its elasticity and its budget so far. At
    a return of ``r`` clicks for one more dollar it spends ``weights * (elasticity / r) ^ (1 / (1 -
    elasticity))`` a day. The return at which all spend the budget there is, is found by halving.
    """
    pooled = {name: (weights, e) for name, (weights, e, _) in platforms.items() if weights > 0 and e > 0}
    budget = sum(platforms[name][2] for name in pooled)

    def spent(log_return: float) -> dict[str, float]:
        return {name: days * exp(min(700.0, log(weights) + (log(e) - log_return) / (1 - e))) for name, (weights, e) in pooled.items()}

    low, high = -200.0, 200.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(spent(middle).values()) > budget else (low, middle)
    return {name: own for name, (_, _, own) in platforms.items()} | spent(high)


def budget_reallocation(
    current_spend: DataFrame, history_days: int = 90, budget_days: int = 30, highest_elasticity: float = 0.8, moved_share: float = 0.25
) -> DataFrame:
    """How to split the coming ``budget_days`` days' budget over campaigns for the most clicks.

    Clicks are taken to follow ``scale * spend ^ elasticity`` per campaign and day.  The
    elasticity is each platform's slope of log clicks on log spend within campaigns
    over its last ``history_days`` days, kept between 0 and ``highest_elasticity``
    so that returns always diminish; the scale is each campaign's own.  The budget of
    all platforms, their recent daily spend carried on, is split so that one more dollar
    brings equally many clicks everywhere.  That also moves money between platforms, but
    for those whose clicks don't rise with spend: they keep their budget.  The proposal goes ``moved_share`` of the way from today's split to
    that one, since a fit says little about budgets far from those tried.

    Spend on days without clicks counts in the budgets, but those days enter neither the
    fit nor ``active_days``.  A campaign without any click only gives budget away, unless
    its whole platform has none.  Campaigns without spend get no row.
    """
    spent = current_spend.where("spend_usd > 0")
    last = spent.groupBy("platform").agg(F.max("spend_date").alias("last_day"))
    recent = spent.join(F.broadcast(last), "platform").where(F.col("spend_date") > F.date_sub("last_day", history_days))
    x, y = (F.when(F.col("clicks") > 0, F.ln(F.col(name).cast("double"))) for name in ("spend_usd", "clicks"))
    campaigns = recent.groupBy("platform", "campaign_id").agg(
        F.max_by("campaign_name", "spend_date").alias("campaign_name"),
        F.count(x).alias("active_days"),
        (F.sum(F.col("spend_usd").cast("double")) * budget_days / history_days).alias("current_budget"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        (F.covar_pop(x, y) * F.count(x)).alias("xy"),
        (F.var_pop(x) * F.count(x)).alias("xx"),
    )
    slope = F.coalesce(F.try_divide(F.sum("xy"), F.sum("xx")), F.lit(0.0))
    platforms = campaigns.groupBy("platform").agg(
        F.greatest(F.lit(0.0), F.least(F.lit(highest_elasticity), slope)).alias("elasticity"),
        F.sum("current_budget").alias("platform_budget"),
    )
    # Equal marginal clicks: spend is in proportion to (scale * elasticity) ^ (1 / (1 - elasticity)).
    log_scale = F.col("mean_y") - F.col("elasticity") * F.col("mean_x")
    weighted = campaigns.join(F.broadcast(platforms), "platform").withColumn("weight", F.coalesce(F.exp(log_scale / (1 - F.col("elasticity"))), F.lit(0.0)))
    totals = weighted.groupBy("platform").agg(F.sum("weight").alias("all_weights"), F.first("elasticity").alias("e"), F.first("platform_budget").alias("b"))
    rows = {row["platform"]: (row["all_weights"], row["e"], row["b"]) for row in totals.collect()}  # one for each platform
    budgets = best_budgets(rows, budget_days)
    totals = current_spend.sparkSession.createDataFrame(
        [(platform, rows[platform][0], budget) for platform, budget in budgets.items()], "platform string, all_weights double, best_budget double"
    )
    best = F.coalesce(F.try_divide(F.col("best_budget") * F.col("weight"), "all_weights"), "current_budget")
    proposed = F.col("current_budget") * (1 - moved_share) + best * moved_share

    def clicks(budget: str):
        return F.coalesce(F.exp(log_scale) * F.pow(F.col(budget) / budget_days, "elasticity") * budget_days, F.lit(0.0))

    return (
        weighted.join(F.broadcast(totals), "platform")
        .withColumn("proposed_budget", proposed)
        .select(
            "platform",
            "campaign_id",
            "campaign_name",
            "active_days",
            "elasticity",
            F.col("current_budget").cast("decimal(14,2)").alias("current_budget_usd"),
            F.col("proposed_budget").cast("decimal(14,2)").alias("proposed_budget_usd"),
            clicks("current_budget").alias("expected_clicks_now"),
            clicks("proposed_budget").alias("expected_clicks_proposed"),
        )
    )
