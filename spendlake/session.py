"""Session settings the jobs rely on, and where they keep their state.

Storage locations are read from the session so that a cluster names shared
storage once:

* ``spark.spendlake.warehouse.dir`` (else ``spark.sql.warehouse.dir``) is the root of
  the warehouse layers the jobs write.
* ``spark.checkpoint.dir`` is where lineage is cut with ``checkpoint()``; it is
  only set here when the session has none (for example in local tests).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.spendlake.warehouse.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every job expects: ANSI casts (a bad value fails instead of becoming
# null), UTC as the session zone, and adaptive execution for runtime re-plans
# (partition coalescing, broadcast conversion by measured size, skew splits).
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


#: Roots that were found to be on storage which all executors share.
_SHARED: set[str] = set()


def build_session(master: str | None = None, app_name: str = "spendlake", **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Root folder of the warehouse layers, from the session configuration.

    On a cluster it has to be storage that all executors share, such as a folder mounted on every machine.
    """
    root = (spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    if root not in _SHARED:
        master, default_fs = spark.conf.get("spark.master", "local"), spark.conf.get("spark.hadoop.fs.defaultFS", "file:///")
        require_shared(root, master, default_fs, lambda: gathers_all_files(spark, root))
        _SHARED.add(root)
    return root


def require_shared(root: str, master: str, default_fs: str = "file:///", mounted: Callable[[], bool] = lambda: False) -> None:
    """Raise an error if ``root`` is a folder of one machine while ``master`` is a cluster.

    ``mounted`` tells whether a folder that looks like one is the same on every machine.
    """
    scheme = root.split(":", 1)[0] if ":/" in root else default_fs.split(":", 1)[0]
    if scheme == "file" and not master.startswith("local") and not mounted():
        raise ValueError(f"{root} is local to each machine: set {WAREHOUSE_CONF} to storage that all executors share")


def gathers_all_files(spark: SparkSession, root: str) -> bool:
    """Whether a file that any executor writes below ``root`` is seen from here; tried out with a few small ones."""
    context = spark.sparkContext
    folder, tasks = f"{root}/_shared-{uuid.uuid4()}", 2 * context.defaultParallelism
    spark.range(0, tasks, 1, tasks).write.parquet(folder)
    found = spark.read.schema("id long").parquet(folder).inputFiles()
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return len(found) == tasks


@contextmanager
def shuffles_removed_early(spark: SparkSession) -> Iterator[None]:
    """Let each query remove its shuffle files when it ends.

    Otherwise they stay until the driver collects its garbage, so that those of a long
    job's queries pile up. It holds for DataFrames that are made meanwhile.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set under the warehouse root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = f"{storage_root(spark)}/_checkpoints"
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def input_slug(input_dir: str) -> str:
    """A stable folder name for the warehouse built from one input folder."""
    clean = input_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(clean) or "inputs"
    return "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base) + "-" + digest
