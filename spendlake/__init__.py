"""Spark-native paid-media and customer warehouse.

The package turns raw advertising spend feeds and daily customer extracts into a
checked star schema: conformed bronze views, silver staging tables, type 2
customer history, a campaign and calendar dimension, a daily spend fact, a
channel-performance mart, and the data tests and freshness checks that guard
them.  Every operator is a function from DataFrames (or Columns) to a DataFrame
(or Column) built from Spark's own expressions, so Catalyst plans it and the
cluster runs it.

Sub-packages:

* ``functions``  column expressions: surrogate keys, money, exact ratios, calendar.
* ``sources``    readers for the input tables and CSV feeds, and the versioned
                 warehouse storage that the jobs write to.
* ``operators``  conform, current-spend merge, star schema, history, quality,
                 profiling and analytics operators.
* ``plans``      end-to-end jobs: the daily refresh, its restart, the quality
                 report, partition refresh, and one job per published report.
* ``streaming``  Structured Streaming ingestion, upsert and history jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
