"""Streaming type 2 customer history.

Customer extracts land as Parquet files. One extract may span several files, mixed with rows of
others. When its last row has landed, the sender writes an end marker to a table of its own. Both
tables are read as streams:

* markers are read first, then all customer rows landed by then. So when the second stream has
  caught up, every row that landed before a marker known to the first has been read;
* rows wait in a staging table, partitioned by extract, until their extract has a marker. Extracts
  without one wait for good;
* complete extracts are applied in ascending time as snapshot runs (see
  :func:`spendlake.operators.history.scd2_merge`). The history version that they produce is
  committed under the time of the newest one, which is the mark of what has been applied;
* rows that arrive after their extract was applied change nothing and are written aside.

A micro-batch that is replayed after a stop overwrites what it had staged, and no extract is applied
before both streams have committed their progress. So each is applied exactly once. Closed versions
are written once and the open versions rewritten; old history is never read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.timestamps import to_ntz
from spendlake.operators.conform import move_load_time_last
from spendlake.operators.history import HISTORY_COLUMNS, scd2_merge
from spendlake.sources.feeds import stream_source_path
from spendlake.sources.storage import Warehouse, run_id_for

TABLE = "snap_customers_stream"


class CustomerHistoryStore:
    """History stored per run: versions it closed plus all open versions (``state``)."""

    def __init__(self, spark: SparkSession, wh: Warehouse):
        self.spark = spark
        self.wh = wh
        self._waiting = wh.location("staging", f"{TABLE}_rows")
        self._markers = wh.location("staging", f"{TABLE}_markers")
        self._late = wh.location("quarantine", f"{TABLE}_late_rows")

    def applied_through(self) -> dt.datetime | None:
        """The time of the newest applied extract."""
        run = self.wh.latest_run("snapshots", TABLE)
        return dt.datetime.strptime(run, "%Y%m%dT%H%M%S") if run else None

    def _stage(self, rows: DataFrame, path: str, batch_id: int, *by: str) -> None:
        """Keep a micro-batch's rows; when it is replayed, they take the place of the same rows."""
        writer = rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch", *by).parquet(path)

    def _staged(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:  # nothing has arrived yet
            return None

    def _completed(self) -> list[dt.datetime]:
        """The times of all extracts with a marker, one value for each extract."""
        markers = self._staged(self._markers)
        return [] if markers is None else sorted(row.loaded_at for row in markers.select("loaded_at").distinct().collect())

    def add_markers(self, batch: DataFrame, batch_id: int) -> None:
        """Note which extracts are complete. A marker older than the applied ones comes too late."""
        mark = self.applied_through()
        new = batch.select("loaded_at") if mark is None else batch.where(F.col("loaded_at") > to_ntz(mark)).select("loaded_at")
        self._stage(new, self._markers, batch_id)

    def add_rows(self, batch: DataFrame, batch_id: int) -> None:
        """Let rows wait for their extract, or write them aside if it has been applied."""
        mark = self.applied_through()
        applied = [] if mark is None else [to_ntz(time) for time in self._completed() if time <= mark]
        rows = move_load_time_last(batch)
        late = F.coalesce(F.col("_loaded_at").isin(applied), F.lit(False)) if applied else F.lit(False)
        self._stage(rows.where(~late).withColumn("extract", F.date_format("_loaded_at", "yyyyMMdd'T'HHmmss")), self._waiting, batch_id, "extract")
        if applied:
            self._stage(rows.where(late), self._late, batch_id)

    def apply_complete(self) -> None:
        """Apply every extract that has a marker and is newer than the applied mark, as one run."""
        mark = self.applied_through()
        ready = [time for time in self._completed() if mark is None or time > mark]
        staged = self._staged(self._waiting)
        if not ready or staged is None:
            return
        run = run_id_for(ready[-1])
        previous = self.wh.latest_run("snapshots", TABLE)
        open_prev = self.wh.read("snapshots", TABLE, previous).where(F.col("state") == "open").drop("state") if previous else None
        batch = staged.where(F.col("extract").isin([run_id_for(time) for time in ready])).drop("batch", "extract")
        result = scd2_merge(open_prev, batch, applied_mark=mark)
        self.wh.write(result.conflicts, "quarantine", "snap_customers_conflicts_stream", run)
        versions = result.closed.unionByName(result.open).withColumn("state", F.when(F.col("valid_to").isNull(), "open").otherwise("closed"))
        self.wh.write(versions.select(*HISTORY_COLUMNS, "state"), "snapshots", TABLE, run, ("state",), gather=False)
        result.release()

    def late_rows(self) -> DataFrame | None:
        """Rows that arrived after their extract was applied, if any did."""
        return self._staged(self._late)

    def history(self) -> DataFrame:
        latest = self.wh.latest_run("snapshots", TABLE)
        if latest is None:
            raise FileNotFoundError("no customer history applied yet")
        runs = self.wh.committed_runs("snapshots", TABLE)
        stored = self.wh.read_runs("snapshots", TABLE, runs)
        kept = stored.where((F.col("state") == "closed") | (F.col("run") == latest))
        return kept.select(*HISTORY_COLUMNS)


def apply_customer_extracts(
    spark: SparkSession,
    customers_path: str,
    extracts_path: str,
    wh: Warehouse,
    max_files_per_trigger: int | None = None,
) -> CustomerHistoryStore:
    """Read what has landed of both tables and apply every complete extract to the history."""
    store = CustomerHistoryStore(spark, wh)

    def catch_up(path: str, take: Callable[[DataFrame, int], None], progress: str) -> None:
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = reader.parquet(stream_source_path(path)).writeStream.foreachBatch(take).trigger(availableNow=True)
        query = writer.option("checkpointLocation", wh.location("_streams", progress)).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    catch_up(extracts_path, store.add_markers, "customer_extract_markers")
    catch_up(customers_path, store.add_rows, "customer_history")
    store.apply_complete()
    return store
