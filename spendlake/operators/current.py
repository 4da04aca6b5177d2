"""Current spend: the latest delivered row per platform, campaign and day.

Spend feeds deliver the same campaign-day again when a platform restates its
numbers, and sometimes deliver a row twice.  The current row of a key is the
row with the greatest ``extracted_at``; exact repeats count once, and a key
whose newest delivery holds two different rows is a conflict that is written
aside rather than guessed.

Everything here is one partial aggregation per key.  For each key Spark keeps
two structs, ordered by delivery time first: the maximum of ``(t, values)``
and the minimum of ``(-t, values)``.  Both pick rows of the newest delivery;
they differ exactly when that delivery holds different rows.  Map-side
combining shrinks a hot key to one small buffer per task before the shuffle,
so a campaign holding a third of all rows does not overload one task, and the
result does not depend on the order in which deliveries are applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.timestamps import since_epoch

DELIVERY_KEY = ["platform", "campaign_id", "spend_date"]
DELIVERY_VALUES = ["campaign_name", "impressions", "clicks", "spend_usd"]
CURRENT_COLUMNS = DELIVERY_KEY + DELIVERY_VALUES + ["extracted_at"]


@dataclass
class CurrentSpend:
    """The outputs of a latest-delivery merge."""

    current: DataFrame
    conflicts: DataFrame
    null_keys: DataFrame


def _key_not_null(key: list[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def newest_delivery_bounds(rows: DataFrame, key=DELIVERY_KEY, values=DELIVERY_VALUES, order: str = "extracted_at") -> DataFrame:
    """Per key: newest delivery time and the least and greatest row delivered then."""
    newest_first = (-since_epoch(order)).alias("_neg_t")
    return rows.groupBy(*key).agg(
        F.max(F.struct(F.col(order).alias("_t"), *[F.col(v) for v in values])).alias("hi"),
        F.min(F.struct(newest_first, *[F.col(v) for v in values])).alias("lo"),
    )


def same_values(values: list[str] = DELIVERY_VALUES) -> Column:
    """Whether a key's newest delivery holds one row only, repeats aside."""
    hi = F.struct(*[F.col("hi")[v].alias(v) for v in values])
    lo = F.struct(*[F.col("lo")[v].alias(v) for v in values])
    return hi.eqNullSafe(lo)


def latest_delivery(deliveries: DataFrame, key=DELIVERY_KEY, values=DELIVERY_VALUES, order="extracted_at") -> CurrentSpend:
    """Merge deliveries into one current row per key, conflicts and null keys set aside."""
    keyed = deliveries.where(_key_not_null(key))
    null_keys = deliveries.where(~_key_not_null(key))
    bounds = newest_delivery_bounds(keyed, key, values, order)
    current = bounds.where(same_values(values)).select(
        *[F.col(k) for k in key], *[F.col("hi")[v].alias(v) for v in values], F.col("hi._t").alias(order)
    )
    conflicts = bounds.where(~same_values(values)).select(*[F.col(k) for k in key], F.col("hi._t").alias(order))
    return CurrentSpend(current=current, conflicts=conflicts, null_keys=null_keys)


def delivery_frontier(rows: DataFrame, key=DELIVERY_KEY, values=DELIVERY_VALUES, order="extracted_at") -> DataFrame:
    """State rows that summarise all deliveries seen so far, for incremental merges.

    A key keeps its current row, or, when its newest delivery conflicts, the
    least and greatest rows of that delivery, both flagged ``conflict``.
    Merging new deliveries is ``delivery_frontier(state ∪ new)``, which equals
    the merge of everything from scratch: the operation is associative,
    commutative and idempotent.  The current table is the unflagged rows.
    """
    bounds = newest_delivery_bounds(rows.where(_key_not_null(key)), key, values, order)
    same = same_values(values)

    def row(side: str):
        return F.struct(
            *[F.col(k) for k in key],
            *[F.col(side)[v].alias(v) for v in values],
            F.col("hi._t").alias(order),
            (~same).alias("conflict"),
        )

    return bounds.select(F.inline(F.when(same, F.array(row("hi"))).otherwise(F.array(row("hi"), row("lo")))))


def current_from_frontier(frontier: DataFrame, key=DELIVERY_KEY, values=DELIVERY_VALUES, order="extracted_at") -> CurrentSpend:
    """Split frontier state into current rows and conflicting keys (no aggregation)."""
    current = frontier.where(~F.col("conflict")).select(*key, *values, order)
    conflicts = frontier.where(F.col("conflict")).select(*key, order).distinct()
    return CurrentSpend(current=current, conflicts=conflicts, null_keys=frontier.limit(0))


def restatements(deliveries: DataFrame) -> DataFrame:
    """Campaign-days whose numbers a later delivery changed.

    Two partial aggregations: per key and delivery time, the least and
    greatest (impressions, clicks, spend); then per key, the first and last
    delivery and whether all deliveries agree.  Keys whose first or last
    delivery itself holds differing rows are left out.
    """
    measures = F.struct("impressions", "clicks", "spend_usd")
    per_time = (
        deliveries.where(_key_not_null(DELIVERY_KEY))
        .groupBy(*DELIVERY_KEY, "extracted_at")
        .agg(F.min(measures).alias("lo"), F.max(measures).alias("hi"))
    )
    per_key = per_time.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("deliveries"),
        F.min(F.struct("extracted_at", "lo", "hi")).alias("first"),
        F.max(F.struct("extracted_at", "lo", "hi")).alias("last"),
        F.min("lo").alias("all_lo"),
        F.max("hi").alias("all_hi"),
    )
    first_spend = F.col("first.hi.spend_usd")
    last_spend = F.col("last.hi.spend_usd")
    return per_key.where(
        (F.col("deliveries") >= 2)
        & ~F.col("all_lo").eqNullSafe(F.col("all_hi"))
        & F.col("first.lo").eqNullSafe(F.col("first.hi"))
        & F.col("last.lo").eqNullSafe(F.col("last.hi"))
    ).select(
        *DELIVERY_KEY,
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("first.extracted_at").alias("first_extracted_at"),
        F.col("last.extracted_at").alias("last_extracted_at"),
        first_spend.alias("first_spend_usd"),
        last_spend.alias("last_spend_usd"),
        (last_spend - first_spend).cast("decimal(13,2)").alias("spend_change_usd"),
    )
