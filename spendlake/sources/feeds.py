"""The input tables as their loading jobs receive them (one Parquet table each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

META_FEED = "meta_ads_raw"
GOOGLE_FEED = "google_ads_raw"
CUSTOMER_FEED = "customers_raw"
CUSTOMER_EXTRACTS = "customer_extracts"
CHANNEL_LOOKUP = "channel_mapping"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder``; a missing table is an error."""
    return spark.read.parquet(table_path(folder, name))


def stream_source_path(path: str) -> str:
    """A path pattern a file stream can watch, matching exactly ``path``.

    The file stream source treats a plain path as the folder to watch; a
    table stored as a single file is turned into a pattern (its first
    character as a one-letter class) that matches only that file or folder.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    if not last or last[0] in "[]{}*?\\":
        return path
    return f"{head}/[{last[0]}]{last[1:]}"
