"""Plan shape: built-in expressions only, no shuffle where none is needed, pushdown to the scan."""

import pytest

from spendlake.plans import jobs
from spendlake.plans.inputs import Inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_fact_needs_no_shuffle(spark, small):
    plan = plan_text(Inputs(spark, small).fct_daily_spend())
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "name",
    ["channel_performance_preview", "campaign_daily_change", "rolling_7day_channel_spend", "spend_restatements", "customer_extract_changes", "cpc_percentiles"],
)
def test_no_python_in_plans(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, small):
    df = jobs.late_spend_rows(spark, small)
    plan = plan_text(df)
    meta_scan = next(line for line in plan.splitlines() if "meta_ads_raw" in line)
    assert "IsNotNull(date)" in meta_scan.split("PushedFilters:")[1]
    assert "ReadSchema: struct<date:date,campaign_id:string,extracted_at:timestamp_ntz>" in meta_scan


def test_top_k_is_limited_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in plan_text(jobs.top_campaigns_by_spend(spark, small))
