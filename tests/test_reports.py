"""Reports checked against brute-force recomputations and their own invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions import utc_month
from starloom.plans import order_jobs, report_jobs
from starloom.sources.landed import Landed


def test_buyer_counts_are_exact_when_small_and_close_otherwise(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = report_jobs.approx_distinct_buyers(spark, d)
    orders = order_jobs.sales_orders_view(Landed(spark, d)).filter(F.col("created_at").isNotNull())
    exact = orders.groupBy("store", "channel_id", utc_month("created_at").alias("month")).agg(
        F.count_distinct(F.when(F.col("customer_id") != 0, F.col("customer_id"))).alias("exact"),
        F.count(F.lit(1)).alias("orders"),
    )
    j = got.join(exact, ["store", "channel_id", "month"], "full_outer").collect()
    assert j
    for r in j:
        assert r.n_orders == r.orders
        if r.exact < 100:
            assert r.buyers == r.exact
        else:
            assert abs(r.buyers - r.exact) <= 0.05 * r.exact


def test_customer_shares_sum_to_one(spark, data_root):
    df = report_jobs.customer_order_counts(spark, f"{data_root}/sf0.01")
    for r in df.groupBy("store", "channel_id").agg(F.sum("share").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9


def test_top_skus_are_ranked_and_bounded(spark, data_root):
    rows = report_jobs.top_skus_by_month(spark, f"{data_root}/sf0.01").collect()
    by = {}
    for r in rows:
        by.setdefault((r.store, r.month), []).append(r)
    for group in by.values():
        group.sort(key=lambda r: r.rank)
        assert [r.rank for r in group] == list(range(1, len(group) + 1)) and len(group) <= 10
        keys = [(-r.quantity, r.sku) for r in group]
        assert keys == sorted(keys)


def test_monthly_sales_equal_the_orders(spark, data_root):
    d = f"{data_root}/sf0.01"
    totals = report_jobs.monthly_store_totals(spark, d).agg(F.sum("sales")).first()[0]
    orders = order_jobs.sales_orders_view(Landed(spark, d)).filter(F.col("created_at").isNotNull())
    assert totals == orders.agg(F.sum("buyer_paid")).first()[0]


def test_margin_is_paid_less_fees_and_cost(spark, data_root):
    rows = report_jobs.order_margin(spark, f"{data_root}/sf0.01")
    wrong = "margin is distinct from buyer_paid - fees - product_cost or uncosted_lines < 0"
    assert rows.where(wrong).isEmpty()


def test_roas_is_revenue_over_cost(spark, data_root):
    for r in report_jobs.ad_return_by_day(spark, f"{data_root}/sf0.01").collect():
        if r.ad_cost == 0:
            assert r.roas is None
        else:
            assert abs(r.roas - float(r.ad_revenue) / float(r.ad_cost)) < 1e-9


def test_late_landing_counts(spark, data_root):
    df = report_jobs.late_landings(spark, f"{data_root}/sf0.01")
    for r in df.collect():
        assert 0 <= r.n_late <= r.n_orders
        assert (r.max_delay_days > 7) == (r.n_late > 0)
