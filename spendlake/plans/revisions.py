"""The channel mart kept up to date by renewing only the days that new deliveries touch.

Each row of the stored mart carries its own revisions: what every run made of its figures. A
run's mart and log thus become visible with the same commit, and a run that stops before it
leaves neither. A day and platform whose last campaign went away keeps its row, with null figures,
for the sake of its revisions. Channel labels and ratios are added when the mart is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.timestamps import to_ntz
from spendlake.operators.current import latest_delivery
from spendlake.operators.marts import daily_channel_sums, labelled_channel_days
from spendlake.operators.star import CALENDAR_END, CALENDAR_START
from spendlake.plans.inputs import Inputs
from spendlake.sources.storage import Warehouse, day_spans

LAYER, TABLE, RUN = "gold", "channel_performance_revised", "current"
FIGURES = {
    "active_campaigns": ("active_campaigns", "bigint"),
    "total_impressions": ("impressions", "bigint"),
    "total_clicks": ("clicks", "bigint"),
    "total_spend_usd": ("spend_usd", "decimal(14,2)"),
}
_CHANGE = ", ".join(f"{side}_{name}: {kind}" for name, kind in FIGURES.values() for side in ("old", "new"))
SCHEMA = (
    "date_day date, platform string, "
    + ", ".join(f"{figure} {kind}" for figure, (_, kind) in FIGURES.items())
    + f", revisions array<struct<run_at: timestamp_ntz, change: string, {_CHANGE}>>"
)
#: Commits of single days after which the mart is written whole, so that readers never join more parts.
MAX_PARTS = 30


def _stored(wh: Warehouse) -> DataFrame:
    return wh.read(LAYER, TABLE, RUN, schema=SCHEMA)


def renew_mart(inputs: Inputs, wh: Warehouse, run_at: str, since: str | None = None) -> None:
    """Bring the mart in ``wh`` up to the deliveries that landed by ``run_at``.

    ``since`` is the time of the run before; without it the mart is built anew, from an empty
    one. Days without rows that landed between the two keep their files.
    """
    landed = inputs.deliveries().where(F.col("extracted_at") <= to_ntz(run_at))
    if since is None:
        before, replaces = inputs.spark.createDataFrame([], SCHEMA), None
    else:
        in_calendar = F.col("spend_date").between(F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date"))
        new = landed.where((F.col("extracted_at") > to_ntz(since)) & in_calendar)
        days = sorted(row.spend_date for row in new.select("spend_date").distinct().collect())  # at most the calendar's days
        if not days:
            return
        landed = landed.where(F.col("spend_date").isin(days))
        before, replaces = _stored(wh).where(F.col("date_day").isin(days)), ("date_day", *day_spans(days))

    now = daily_channel_sums(latest_delivery(landed).current)
    figures = [F.col(f"{side}.{figure}").alias(f"{side}_{name}") for figure, (name, _) in FIGURES.items() for side in ("old", "new")]
    was, is_now = F.col("old.active_campaigns").isNotNull(), F.col("new.active_campaigns").isNotNull()
    change = F.when(~was, "new").when(~is_now, "gone").otherwise("changed")
    revision = F.array(F.struct(to_ntz(run_at).alias("run_at"), change.alias("change"), *figures))
    old, new = (F.struct(*[F.col(f"{side}.{figure}") for figure in FIGURES]) for side in ("old", "new"))
    revisions = F.coalesce("old.revisions", F.array().cast(f"array<struct<run_at: timestamp_ntz, change: string, {_CHANGE}>>"))
    renewed = before.alias("old").join(now.alias("new"), ["date_day", "platform"], "full").select(
        "date_day",
        "platform",
        *[F.col(f"new.{figure}") for figure in FIGURES],
        F.when(old.eqNullSafe(new), revisions).otherwise(F.concat(revisions, revision)).alias("revisions"),
    )
    wh.write(renewed, LAYER, TABLE, RUN, replaces=replaces)
    commits = wh.commits(LAYER, TABLE)
    if len(commits) > MAX_PARTS and all(commit.ranged for commit in commits[-MAX_PARTS:]):
        wh.write(_stored(wh), LAYER, TABLE, RUN)


def renewed_mart(wh: Warehouse, lookup: DataFrame) -> DataFrame:
    """The mart as of its last run, in the shape of the other channel marts."""
    return labelled_channel_days(_stored(wh).where(F.col("active_campaigns").isNotNull()).drop("revisions"), lookup)


def revision_log(wh: Warehouse) -> DataFrame:
    """One row for each figure row that a run added, removed or changed."""
    changes = _stored(wh).select("date_day", "platform", F.inline("revisions"))
    return changes.select("run_at", "date_day", "platform", "change", *[f"{side}_{name}" for name, _ in FIGURES.values() for side in ("old", "new")])


def mart_revisions(inputs: Inputs, wh: Warehouse, run_times: Sequence[str]) -> DataFrame:
    """Build the mart at the first of the ascending ``run_times``, renew it at the others, and return the log."""
    for since, run_at in zip([None, *run_times], run_times, strict=False):
        renew_mart(inputs, wh, run_at, since)
    return revision_log(wh)
