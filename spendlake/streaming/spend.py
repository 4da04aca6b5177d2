"""Streaming spend jobs over deliveries landing as Parquet files.

Three jobs share one source: the Meta and Google feed folders read as file
streams, conformed as in the bronze views and carrying ``extracted_at``.

* :func:`ingest_spend` appends conformed rows to the silver spend table with
  the file sink, whose commit log makes output exactly-once across restarts.
* :func:`upsert_current_spend` merges each micro-batch into the current spend
  state, and :func:`maintain_daily_totals` also keeps running daily totals.

The state is the delivery frontier (see :mod:`spendlake.operators.current`) in two
tables partitioned by ``spend_date``: the current rows, and aside from them the
rows of keys whose newest delivery conflicts.  A micro-batch reads the days that it
has rows for, writes them to a new folder and then commits that folder in place of
those days.  So one late row rewrites one day, and a stop before a commit loses
nothing: merging is idempotent, and the batch is replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.conform import GOOGLE, META, SPEND_COLUMNS, conform_spend
from spendlake.operators.current import CURRENT_COLUMNS, delivery_frontier
from spendlake.sources.feeds import stream_source_path
from spendlake.sources.storage import Warehouse, day_spans

TOTALS_COLUMNS = ["platform", "spend_date", "active_campaigns", "total_impressions", "total_clicks", "total_spend_usd"]
CURRENT_SCHEMA = "platform string, campaign_id string, spend_date date, campaign_name string, impressions int, clicks int, spend_usd decimal(12,2), extracted_at timestamp_ntz"
TOTALS_SCHEMA = "platform string, spend_date date, active_campaigns bigint, total_impressions bigint, total_clicks bigint, total_spend_usd decimal(14,2)"
#: All micro-batches write to one run of the state's tables.
STREAM_RUN = "stream"
#: Commits of some days after which a table is written whole again.
MAX_PARTS = 16


def delivery_stream(spark: SparkSession, meta_path: str, google_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Conformed spend rows of both feeds as one stream, with ``extracted_at``."""

    def read(path: str) -> DataFrame:
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_source_path(path))

    processing_time = F.current_timestamp().cast("timestamp_ntz")
    meta = conform_spend(read(meta_path), META, as_of=processing_time, with_extracted_at=True)
    google = conform_spend(read(google_path), GOOGLE, as_of=processing_time, with_extracted_at=True)
    return meta.unionByName(google)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_spend(spark: SparkSession, meta_path: str, google_path: str, wh: Warehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every delivered row, conformed, to the streamed silver spend table."""
    sink = wh.location("silver", "stg_spend_stream")
    stream = delivery_stream(spark, meta_path, google_path, max_files_per_trigger).select(*SPEND_COLUMNS)
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", wh.location("_streams", "stg_spend_ingest"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(sink).select(*SPEND_COLUMNS)


class SpendStateStore:
    """The current-spend state: current rows and conflicting ones, partitioned by ``spend_date``."""

    def __init__(self, spark: SparkSession, wh: Warehouse, name: str = "spend_frontier_stream"):
        self.spark = spark
        self.wh = wh
        self.name = name
        self.totals_name = f"{name}_daily_totals"
        self.conflicts_name = f"{name}_conflicts"
        self.null_keys_path = wh.location("quarantine", f"{name}_null_keys")

    def merge(self, batch: DataFrame, batch_id: int, with_totals: bool = False) -> None:
        """Merge one micro-batch of conformed deliveries into the state.

        The batch feeds three outputs, so it is kept for the duration of the
        call (lost blocks are recomputed from the source files of the batch).
        """
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._merge(batch, batch_id, with_totals)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, batch_id: int, with_totals: bool) -> None:
        keyed = batch.where(F.col("campaign_id").isNotNull() & F.col("spend_date").isNotNull())
        null_keys = batch.where(F.col("campaign_id").isNull() | F.col("spend_date").isNull())
        null_keys.write.mode("overwrite").parquet(f"{self.null_keys_path}/batch={batch_id}")
        days = sorted(row["spend_date"] for row in keyed.select("spend_date").distinct().collect())  # calendar days
        if not days:
            return
        rows = keyed.select(*CURRENT_COLUMNS)
        for layer, name in (("silver", self.name), ("quarantine", self.conflicts_name)):
            if self._exists(layer, name):
                rows = self.wh.read(layer, name, STREAM_RUN, CURRENT_COLUMNS, CURRENT_SCHEMA).where(F.col("spend_date").isin(days)).unionByName(rows)
        state = delivery_frontier(rows).persist(StorageLevel.MEMORY_AND_DISK)
        current = state.where("not conflict").select(*CURRENT_COLUMNS)
        self._replace(current, "silver", self.name, days)
        self._replace(state.where("conflict").select(*CURRENT_COLUMNS), "quarantine", self.conflicts_name, days)
        if with_totals:
            self._replace(daily_totals(current), "gold", self.totals_name, days)
        state.unpersist()

    def _exists(self, layer: str, name: str) -> bool:
        return self.wh.latest_run(layer, name) is not None

    def _replace(self, rows: DataFrame, layer: str, name: str, days: list[dt.date]) -> None:
        """Commit ``rows`` as the given days of a table, or as the whole of a new one.

        Every so many commits the table is written whole, so that a reader never joins more parts.
        """
        spans = ("spend_date", *day_spans(days)) if self._exists(layer, name) else None
        self.wh.write(rows, layer, name, STREAM_RUN, ("spend_date",), replaces=spans)
        commits = self.wh.commits(layer, name)
        if len(commits) > MAX_PARTS and all(c.ranged for c in commits[-MAX_PARTS:]):
            self.wh.write(self.wh.read(layer, name, STREAM_RUN, schema=rows.schema), layer, name, STREAM_RUN, ("spend_date",))

    def current(self) -> DataFrame:
        return self.wh.read("silver", self.name, STREAM_RUN, CURRENT_COLUMNS, CURRENT_SCHEMA)

    def conflicts(self) -> DataFrame:
        """The least and the greatest row of each key whose newest delivery holds different rows."""
        return self.wh.read("quarantine", self.conflicts_name, STREAM_RUN, CURRENT_COLUMNS, CURRENT_SCHEMA)

    def totals(self) -> DataFrame:
        return self.wh.read("gold", self.totals_name, STREAM_RUN, TOTALS_COLUMNS, TOTALS_SCHEMA)


def daily_totals(current: DataFrame) -> DataFrame:
    """Current campaigns and sums per platform and day."""
    return current.groupBy("platform", "spend_date").agg(
        F.count("*").cast("bigint").alias("active_campaigns"),
        F.sum("impressions").cast("bigint").alias("total_impressions"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        F.sum("spend_usd").cast("decimal(14,2)").alias("total_spend_usd"),
    )


def upsert_current_spend(
    spark: SparkSession,
    meta_path: str,
    google_path: str,
    wh: Warehouse,
    with_totals: bool = False,
    checkpoint_name: str = "spend_upsert",
    max_files_per_trigger: int | None = None,
) -> SpendStateStore:
    """Merge the delivery stream into the current spend state until caught up."""
    store = SpendStateStore(spark, wh, "spend_frontier_" + checkpoint_name)
    stream = delivery_stream(spark, meta_path, google_path, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: store.merge(df, batch_id, with_totals))
        .option("checkpointLocation", wh.location("_streams", checkpoint_name))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return store


def maintain_daily_totals(spark: SparkSession, meta_path: str, google_path: str, wh: Warehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running daily totals per platform; restated rows replace their earlier values."""
    store = upsert_current_spend(
        spark, meta_path, google_path, wh, with_totals=True, checkpoint_name="spend_daily_totals", max_files_per_trigger=max_files_per_trigger
    )
    return store.totals()
