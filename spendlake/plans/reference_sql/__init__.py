"""Reference SQL for the published jobs, written for DuckDB over the feed tables.

Each ``<job>.sql`` states the job's result as one SQL query over views named
after the feed tables in ``FEED_TABLES``, with the jobs' default load time.  The test suite
runs both and compares the results row for row; the SQL is never used to
compute a job.
"""

from __future__ import annotations

from importlib import resources

FEED_TABLES = ("meta_ads_raw", "google_ads_raw", "customers_raw", "customer_extracts", "channel_mapping")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
