"""Headered CSV feeds.

Both readers accept RFC 4180 style files: comma separated, fields quoted with
doubled inner quotes when they hold a comma, quote or line break, and null as
an empty unquoted field.  Reads fail fast on malformed records; a missing path
is an error, never an empty result.  Text is kept exactly, including
leading and trailing spaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reader(spark: SparkSession, null_value: str):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
    )


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, those with the same first line together."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start").where("file_block_start = 0")
    found = lines.groupBy("file_path").agg(F.first("value").alias("header")).groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return [row.files for row in found.orderBy("header").collect()]  # one path per file


def csv_scan_inferred(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Read a headered CSV feed, inferring column types from the text.

    Dates (``yyyy-MM-dd``) come back as dates, zone-less date-times as
    ``timestamp_ntz`` (the same wall-clock value), all-integer columns as
    ``bigint`` and everything else as text.  Inference costs one extra pass
    over the files; loaders that know the schema should use
    :func:`csv_scan_typed`.
    """
    df = _reader(spark, null_value).option("inferSchema", True).option("preferDate", True).csv(path)
    fixed = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            col = col.cast("timestamp_ntz")
        elif isinstance(field.dataType, T.IntegerType):
            col = col.cast("bigint")
        fixed.append(col.alias(field.name))
    return df.select(*fixed)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "") -> DataFrame:
    """Read a headered CSV feed with declared column types, binding columns by header name.

    Every field is read as text and cast by name under ANSI rules, so the
    header order does not matter, in a folder not even from file to file, and a value that does not parse as its
    declared type fails the read instead of becoming null.
    """
    parts = []
    for files in _files_by_header(spark, path) or [path]:
        raw = _reader(spark, null_value).csv(files)
        missing = [f.name for f in schema.fields if f.name not in raw.columns]
        if missing:
            raise ValueError(f"CSV feed at {path} lacks declared columns: {missing}")
        parts.append(raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts)


LOOKUP_SCHEMA = T.StructType(
    [T.StructField("platform", T.StringType()), T.StructField("channel_name", T.StringType()), T.StructField("channel_group", T.StringType())]
)


def seed_lookup_load(spark: SparkSession, path: str) -> DataFrame:
    """Read the platform-to-channel lookup from its headered CSV seed, text unchanged."""
    return csv_scan_typed(spark, path, LOOKUP_SCHEMA)
