"""Inputs and storage: feed tables, CSV feeds and the versioned warehouse."""

from spendlake.sources.csv import csv_scan_inferred, csv_scan_typed, seed_lookup_load
from spendlake.sources.feeds import (
    CHANNEL_LOOKUP,
    CUSTOMER_FEED,
    GOOGLE_FEED,
    META_FEED,
    read_table,
)
from spendlake.sources.storage import Warehouse, materialize_view, rebalance, run_id_for

__all__ = [
    "CHANNEL_LOOKUP",
    "CUSTOMER_FEED",
    "GOOGLE_FEED",
    "META_FEED",
    "Warehouse",
    "csv_scan_inferred",
    "csv_scan_typed",
    "materialize_view",
    "read_table",
    "rebalance",
    "seed_lookup_load",
    "run_id_for",
]
