"""The warehouse's inputs and the relations every job derives from them.

``Inputs`` binds a session to a folder holding the four feed tables.  Its
methods build relations lazily; nothing is read until a job runs an action or
writes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import conform, current, star
from spendlake.sources.feeds import CHANNEL_LOOKUP, CUSTOMER_FEED, GOOGLE_FEED, META_FEED, read_table
from spendlake.sources.storage import Warehouse

# Load time used by the published jobs when the caller gives none, so that
# repeated runs produce identical tables.
DEFAULT_AS_OF = "2025-01-01 06:00:00"


@dataclass
class Inputs:
    spark: SparkSession
    folder: str
    as_of: str = DEFAULT_AS_OF
    _warehouse: Warehouse | None = field(default=None, repr=False)
    _tables: dict = field(default_factory=dict, repr=False)

    # feeds -----------------------------------------------------------------
    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def meta_raw(self) -> DataFrame:
        return self._table(META_FEED)

    def google_raw(self) -> DataFrame:
        return self._table(GOOGLE_FEED)

    def customers_raw(self) -> DataFrame:
        return self._table(CUSTOMER_FEED)

    def channel_mapping(self) -> DataFrame:
        return self._table(CHANNEL_LOOKUP).select("platform", "channel_name", "channel_group")

    @property
    def warehouse(self) -> Warehouse:
        if self._warehouse is None:
            self._warehouse = Warehouse.for_inputs(self.spark, self.folder)
        return self._warehouse

    # bronze and silver -------------------------------------------------------
    def bronze_meta(self) -> DataFrame:
        return conform.conform_meta_spend(self.meta_raw(), self.as_of)

    def bronze_google(self) -> DataFrame:
        return conform.conform_google_spend(self.google_raw(), self.as_of)

    def stg_spend(self) -> DataFrame:
        return conform.stg_spend_union(self.bronze_meta(), self.bronze_google())

    def deliveries(self) -> DataFrame:
        return conform.spend_deliveries(self.meta_raw(), self.google_raw())

    def current_spend(self) -> current.CurrentSpend:
        return current.latest_delivery(self.deliveries())

    def raw_customers(self) -> DataFrame:
        return conform.move_load_time_last(self.customers_raw())

    def bronze_customers(self) -> DataFrame:
        return conform.conform_customers(self.raw_customers(), self.as_of)

    # gold ------------------------------------------------------------------
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark)

    def dim_campaign(self) -> DataFrame:
        return star.dim_campaign(self.stg_spend())

    def fct_daily_spend(self) -> DataFrame:
        return star.fct_daily_spend(self.stg_spend())

    def agg_channel_performance(self) -> DataFrame:
        stg = self.stg_spend()
        return star.agg_channel_performance(
            star.fct_daily_spend(stg), star.dim_campaign(stg), self.dim_date(), self.channel_mapping()
        )
