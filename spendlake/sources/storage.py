"""Versioned warehouse tables on plain Parquet.

Without a table format that supports row-level writes, a job cannot replace a
table it is still reading (the incremental customer table and the history
both read their own previous state).  Every write therefore goes to a folder of
its own, ``<root>/<layer>/<name>/run=<run_id>/attempt=<id>``, and only after the
write succeeded does the table's commit log (``_commits``) name that folder.
Readers follow the log: the newest record of a run says which attempt counts.
Nothing that was committed is written again, so jobs may run side by side, and
one that stops part-way leaves at most a folder that nobody reads.

A record can also cover ranges of one column.  Its rows then stand in for those
of the same ranges in the attempt before it, whose files stay as they are.

Old versions stay until :meth:`Warehouse.remove` is told which folders nobody needs.
It removes only what this process wrote.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.session import input_slug, storage_root

_COMMIT_SCHEMA = "run_id string, attempt string, at bigint, ranged string, low string, high string, writer string"

#: Folders of the table versions that this process has written.
_WRITTEN: set[str] = set()


class Commit(NamedTuple):
    """One complete write: ``at`` orders records; ``ranged`` names the column of which it replaces ranges.

    ``low`` and ``high`` list the first and last values of the ranges, with commas between them.
    ``writer`` is the refresh that wrote it, if any did.
    """

    run_id: str
    attempt: str
    at: int
    ranged: str | None = None
    low: str | None = None
    high: str | None = None
    writer: str | None = None


def run_id_for(as_of: str | dt.datetime) -> str:
    """Sortable run id for a run at ``as_of`` (e.g. ``20250101T060000``)."""
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.fromisoformat(str(as_of).replace("Z", ""))
    return as_of.strftime("%Y%m%dT%H%M%S")


def day_spans(days: list[dt.date]) -> tuple[str, str]:
    """The first and the last days of all stretches of consecutive ``days``, with commas between them."""
    one = dt.timedelta(days=1)
    firsts = [day for day, before in zip(days, [None, *days], strict=False) if before is None or day - before > one]
    lasts = [day for day, after in zip(days, [*days[1:], None], strict=True) if after is None or after - day > one]
    return ",".join(map(str, firsts)), ",".join(map(str, lasts))


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a transform as a view with no stored copy; it always reflects its inputs."""
    df.createOrReplaceTempView(name)
    return df


def rebalance(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by ``cols`` for a partitioned write, letting adaptive execution split skew."""
    return df.hint("rebalance", *cols)


class Warehouse:
    """Layers of versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, until: int | None = None):
        """``until`` hides commits after that moment, so that all tables are seen as they were then."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._until = until
        #: What :meth:`write` notes as the writer of a table.
        self.writer: str | None = None
        self._log: dict[tuple[str, str], list[Commit]] = {}

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_dir: str) -> "Warehouse":
        """The warehouse built from the input tables in ``input_dir``."""
        return cls(spark, f"{storage_root(spark)}/spendlake/{input_slug(input_dir)}")

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def version_path(self, layer: str, name: str, run_id: str) -> str:
        """The folder of the full write that counts for a run, or the run's folder if there is none."""
        full = [c for c in self.commits(layer, name) if c.run_id == run_id and not c.ranged]
        return self._attempt_path(layer, name, full[-1]) if full else f"{self.location(layer, name)}/run={run_id}"

    def _attempt_path(self, layer: str, name: str, commit: Commit) -> str:
        return f"{self.location(layer, name)}/run={commit.run_id}/attempt={commit.attempt}"

    def commits(self, layer: str, name: str) -> list[Commit]:
        """The table's commit records, oldest first; read once per table and instance."""
        if (layer, name) not in self._log:
            try:
                log = self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", True)
                records = [Commit(*row) for row in log.parquet(f"{self.location(layer, name)}/_commits").collect()]
                records = [c for c in records if self._until is None or c.at <= self._until]
            except AnalysisException:
                records = []
            self._log[(layer, name)] = sorted(records, key=lambda c: (c.at, c.attempt))
        return self._log[(layer, name)]

    def committed_runs(self, layer: str, name: str) -> list[str]:
        """Committed run ids of a table, oldest first."""
        return sorted({c.run_id for c in self.commits(layer, name)})

    def committed_at(self, layer: str, name: str, run_id: str) -> int:
        """When the run last committed the table, as a number that grows; 0 if it never did."""
        return max((c.at for c in self.commits(layer, name) if c.run_id == run_id), default=0)

    def latest_run(self, layer: str, name: str, at_or_before: str | None = None, before: str | None = None):
        runs = self.committed_runs(layer, name)
        if at_or_before is not None:
            runs = [r for r in runs if r <= at_or_before]
        if before is not None:
            runs = [r for r in runs if r < before]
        return runs[-1] if runs else None

    def commit(self, layer: str, table: str, commit: Commit) -> None:
        """Record a complete write. Each record has a folder of its own, so writers don't meet."""
        values = [F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(commit, map(str.split, _COMMIT_SCHEMA.split(", ")), strict=True)]
        log = self.commits(layer, table)  # read before the record is part of it
        record = self.spark.range(0, 1, 1, 1).select(*values)
        record.write.parquet(f"{self.location(layer, table)}/_commits/{commit.attempt}")
        log.append(commit)

    def begin_refresh(self, run_id: str) -> str:
        """Note in the journal that a refresh starts, and return its name as a writer."""
        writer = f"r-{uuid.uuid4()}"
        self.commit("ops", "refreshes", Commit(run_id, writer, time.time_ns(), writer=writer))
        return writer

    def stopped_refresh(self, run_id: str) -> str | None:
        """The run's newest refresh if it never wrote its report."""
        begun = [c.writer for c in self.commits("ops", "refreshes") if c.run_id == run_id]
        finished = {c.writer for c in self.commits("ops", "refresh_report")}
        return begun[-1] if begun and begun[-1] not in finished else None

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        run_id: str,
        partition_by: tuple[str, ...] = (),
        gather: bool = True,
        replaces: tuple[str, str, str] | None = None,
        counts: tuple[Observation, list[Column]] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the run's version of ``layer.name``, commit it, and return the stored rows.

        With ``partition_by`` and ``gather`` the rows are first rebalanced on the
        partition columns: rows of one partition value meet in few tasks (few files
        per folder), while adaptive execution splits a value that holds too many
        rows over several tasks.  Columns of few values don't need it.

        ``replaces`` names a column with a first and last value, or with several of
        each and commas between them: the write then stands in for those ranges only.

        ``counts`` are aggregates of the rows, taken as they are written. They are observed after
        the rebalancing, in the tasks that write: of those Spark counts each once, also when
        an executor is lost and tasks run again.
        """
        columns = df.columns
        if partition_by and gather:
            df = rebalance(df, *partition_by)
        if counts:
            df = df.observe(counts[0], *counts[1])
        writer = df.write.option("compression", "zstd")  # halves hashed keys, which Spark's default codec leaves as they are
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        attempt = f"a-{uuid.uuid4()}"
        commit = Commit(run_id, attempt, time.time_ns(), *(replaces or (None,) * 3), self.writer)
        _WRITTEN.add(self._attempt_path(layer, name, commit))
        writer.parquet(self._attempt_path(layer, name, commit))
        commit = commit._replace(at=time.time_ns())
        self.commit(layer, name, commit)
        if replaces:
            return self.read(layer, name, run_id, columns, df.schema)
        return self._stored(layer, name, commit, df.schema).select(*columns)

    def _stored(self, layer: str, name: str, commit: Commit, schema: T.StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._attempt_path(layer, name, commit))

    def read(
        self,
        layer: str,
        name: str,
        run_id: str | None = None,
        columns: list[str] | None = None,
        schema: T.StructType | str | None = None,
    ) -> DataFrame:
        """The committed version ``run_id`` of a table, or its newest version.

        A partitioned table that may be empty needs its ``schema``: it has no files to tell it.
        """
        run = run_id or self.latest_run(layer, name)
        if run is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        own = [c for c in self.commits(layer, name) if c.run_id == run]
        last_full = max(i for i, c in enumerate(own) if not c.ranged)
        df = self._stored(layer, name, own[last_full], schema)
        for c in own[last_full + 1 :]:
            column, kind = F.col(c.ranged), df.schema[c.ranged].dataType
            ranges = zip(c.low.split(","), c.high.split(","), strict=True)
            replaced = reduce(or_, [column.between(F.lit(low).cast(kind), F.lit(high).cast(kind)) for low, high in ranges])
            df = df.where(column.isNull() | ~replaced).unionByName(self._stored(layer, name, c, df.schema))
        return df.select(*columns) if columns else df

    def read_runs(self, layer: str, name: str, runs: list[str]) -> DataFrame:
        """The versions of several runs in one table, told apart by the column ``run``."""
        paths = [self.version_path(layer, name, run) for run in runs]
        return self.spark.read.option("basePath", self.location(layer, name)).parquet(*paths).drop("attempt")

    def folders(self, layer: str, name: str, run_id: str, in_use: bool = True) -> list[str]:
        """The folders that hold a run's version of a table, or all that the run has committed for it."""
        own = [c for c in self.commits(layer, name) if c.run_id == run_id]
        first = max((i for i, c in enumerate(own) if not c.ranged), default=0) if in_use else 0
        return [self._attempt_path(layer, name, c) for c in own[first:]]

    def remove(self, folders: Iterable[str]) -> None:
        """Delete folders of table versions, or partitions in them, if this process wrote them."""
        context = self.spark.sparkContext
        for folder in folders:
            if _WRITTEN.intersection((folder, folder.rpartition("/")[0])):
                path = context._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    def append_rows(self, df: DataFrame, layer: str, name: str) -> None:
        """Append to a log-like table (run reports, refresh decisions)."""
        df.write.parquet(f"{self.location(layer, name)}/{uuid.uuid4()}")
