"""Schemas the loaders expect of each feed."""

from __future__ import annotations

from pyspark.sql import types as T

META = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("spend_cents", T.LongType()),
    ]
)

GOOGLE = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("ad_group_id", T.StringType()),
        T.StructField("ad_group_name", T.StringType()),
        T.StructField("imps", T.LongType()),
        T.StructField("clks", T.LongType()),
        T.StructField("cost_usd", T.DoubleType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("_loaded_at", T.StringType()),
    ]
)

# The Google feed as a typed CSV reader declares it, delivery time included.
GOOGLE_CSV = T.StructType([*GOOGLE.fields, T.StructField("extracted_at", T.TimestampNTZType())])
