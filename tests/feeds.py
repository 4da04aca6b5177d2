"""Small made-up feed tables for warehouse and streaming tests."""

from __future__ import annotations

import datetime as dt

META = "date date, campaign_id string, campaign_name string, impressions bigint, clicks bigint, spend_cents bigint, account_id string, extracted_at timestamp_ntz"
GOOGLE = "report_date date, ad_group_id string, ad_group_name string, imps bigint, clks bigint, cost_usd double, extracted_at timestamp_ntz"
CUSTOMERS = "customer_id bigint, email string, full_name string, plan_tier string, signup_date date, _loaded_at string, referral_source string"
LOOKUP = "platform string, channel_name string, channel_group string"


def delivered(day: dt.date, hours: int = 30) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)


def clean_meta(days: int = 10, campaigns: int = 3):
    rows = []
    for c in range(campaigns):
        for d in range(days):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
            rows.append((day, str(100 + c), f"Meta {c}", 1000 + d, 10 + c, 500 + 7 * d, "act_1", delivered(day)))
    return rows


def clean_google(days: int = 10, groups: int = 2):
    rows = []
    for g in range(groups):
        for d in range(days):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
            rows.append((day, str(100 + g), f"Google {g}", 800 + d, 8 + g, 3.25 + d, delivered(day, 31)))
    return rows


def extract(day: int, edits: dict | None = None, drop: set | None = None, extra=()):
    stamp = f"2024-02-{day:02d}T06:00:00Z"
    tiers = ["free", "starter", "growth", "enterprise"]
    rows = []
    for k in range(1, 9):
        if drop and k in drop:
            continue
        tier, email = tiers[k % 4], f"user{k}@example.test"
        if edits and k in edits:
            tier, email = edits[k]
        rows.append((k, email, f"Name {k}", tier, dt.date(2022, 1, 1) + dt.timedelta(days=k), stamp, None))
    rows.extend((k, f"user{k}@example.test", f"Name {k}", "free", dt.date(2023, 1, 1), stamp, "ads") for k in extra)
    return rows


LOOKUP_ROWS = [("meta", "Meta Ads", "Paid Social"), ("google", "Google Ads", "Paid Search"), ("bing", "Microsoft Ads", "Paid Search")]


def write_folder(spark, folder, meta=None, google=None, customers=None, lookup=None) -> str:
    """Write the four feed tables as Parquet under ``folder``."""
    tables = {
        "meta_ads_raw": (meta if meta is not None else clean_meta(), META),
        "google_ads_raw": (google if google is not None else clean_google(), GOOGLE),
        "customers_raw": (customers if customers is not None else extract(1) + extract(2, {3: ("growth", "user3@example.test")}), CUSTOMERS),
        "channel_mapping": (lookup if lookup is not None else LOOKUP_ROWS, LOOKUP),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
