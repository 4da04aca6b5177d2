"""Clean refreshes: dirty rows set aside, tables published together, missed runs made up for."""

import datetime as dt
import time
from pathlib import Path
from spendlake.operators.conform import META
from spendlake.session import SHUFFLE_CLEANUP_CONF, shuffles_removed_early
from tests import feeds

RUNS = ("2024-02-01 07:00:00", "2024-02-03 07:00:00")


def dirty_folder(spark, path):
    """Made-up feeds with a repeated, a restated, a null-key and a renamed spend row, and faulty customers."""
    day = dt.date(2024, 1, 5)
    meta = feeds.clean_meta(days=5, campaigns=2)
    meta += [
        meta[0],
        (day, None, "no id", 5, 1, 100, "act_1", feeds.delivered(day)),
        (day, "100", "Renamed", 5, 1, 100, "act_1", dt.datetime(2024, 2, 2)),  # restated after the first run
    ]
    second = feeds.extract(2, {3: ("growth", "user3@example.test"), 4: ("FREE", "user4@example.test")}, drop={5}, extra=[9])
    customers = feeds.extract(1) + second + second[:1]
    return feeds.write_folder(spark, path, meta=meta, google=feeds.clean_google(days=5, groups=1), customers=customers)


def test_queries_remove_their_shuffle_files(spark, tmp_path):
    def shuffle_files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with shuffles_removed_early(spark):
        spark.range(1000).repartition(4, "id").write.parquet(str(tmp_path / "out"))
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
    until = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
