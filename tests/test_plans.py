"""Physical plans: no Python on the workers, no cartesian products, pushed filters, map-side reduction."""

from __future__ import annotations

import pytest

from starloom.plans import ads_jobs, billing_jobs, order_jobs, product_jobs, report_jobs

LAZY_JOBS = [
    order_jobs.ml_fees,
    order_jobs.shopee_fees,
    order_jobs.union_channels_job,
    order_jobs.merge_order_items_job,
    product_jobs.consolidate_products,
    product_jobs.merge_cost_sources,
    ads_jobs.union_ad_metrics,
    ads_jobs.campaign_windows,
    billing_jobs.monthly_operating_costs,
    report_jobs.order_margin,
    report_jobs.monthly_store_totals,
    report_jobs.top_skus_by_month,
    report_jobs.approx_distinct_buyers,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_dedup_reduces_before_the_shuffle(spark, data_root):
    plan = plan_of(order_jobs.ml_items(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = plan_of(order_jobs.enrich_shipping(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)" in plan
    assert "ReadSchema: struct<id:string,store:string,page_seq:bigint,position:int,shipping:struct<id:string>>" in plan
