"""A cluster's warehouse in a folder that is mounted on every machine."""

import os

import pytest

from spendlake import session
from spendlake.plans import jobs
from spendlake.sources.storage import Warehouse
from tests import feeds

JOBS = [
    "agg_channel_performance",
    "bronze_customers",
    "approx_active_campaigns",
    "agg_channel_performance_current",
    "bronze_google_spend",
    "budget_reallocation",
    "bronze_meta_spend",
    "campaign_daily_change",
    "campaign_lifetime_performance",
    "campaign_spend_anomalies",
    "channel_monthly_performance",
    "channel_mapping_seed_load",
    "campaign_dimension_current",
    "channel_spend_forecast",
    "channel_weekly_performance",
    "campaign_gap_days",
    "channel_zero_spend_days",
    "clean_warehouse_refresh",
    "cpc_percentiles",
    "customer_tier_funnel",
    "customer_acquisition_cost",
    "daily_warehouse_refresh",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return feeds.write_folder(spark, tmp_path_factory.mktemp("feeds"))


@pytest.fixture()
def cluster(spark, fresh_warehouse):
    """The warehouse folder of a session that names a cluster as its master."""
    master = spark.conf.get("spark.master")
    spark.conf.set("spark.master", "spark://cluster:7077")
    yield fresh_warehouse
    spark.conf.set("spark.master", master)


def test_a_folder_that_gathers_all_files_is_used(spark, cluster):
    assert session.storage_root(spark) == cluster
    assert os.listdir(cluster) == []


def test_a_folder_that_misses_files_is_refused(spark, cluster, monkeypatch):
    monkeypatch.setattr(session, "gathers_all_files", lambda *_: False)
    with pytest.raises(ValueError):
        session.storage_root(spark)


@pytest.mark.parametrize("job", JOBS)
def test_jobs_write_to_it(spark, folder, cluster, monkeypatch, job):
    def stop(*_, **__):
        raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, "write", stop)
    with pytest.raises(KeyboardInterrupt):
        getattr(jobs, job)(spark, folder)
