"""Edge cases of the pipeline's rules: defaults, freight, fee overrides, dates, costs, windows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators import calendars
from starloom.plans import ads_jobs, billing_jobs, order_jobs, product_jobs
from tests.landed import T0, escrow, fee, listed, ml_line, ml_order, shopee_detail, write_tables


def test_quantity_zero_counts_one_and_paid_falls_through(spark):
    d = write_tables(
        spark,
        {
            "ml_order_records": [ml_order("A", items=[ml_line("L", qty=0, price=10)])],
            "shopee_order_details": [shopee_detail("S", total="10")],
            "shopee_order_list": [listed("S")],
            "shopee_escrow": [escrow("S", income={"buyer_total_amount": 30}, payment=0)],
        },
    )
    assert order_jobs.ml_items(spark, d).first().quantity == 1
    assert order_jobs.shopee_orders_to_star(spark, d).first().buyer_paid == Decimal("30.00")


def test_greatest_title_wins(spark):
    rows = [ml_order(f"O{i}", position=i, items=[ml_line(f"L{i}", sku="7", title=t)])
            for i, t in enumerate(["Alpha", "Zeta", None])]
    d = write_tables(spark, {"ml_order_records": rows})
    assert product_jobs.consolidate_products(spark, d).first().description == "Zeta"


def test_same_order_on_two_pages_counts_once(spark):
    a = ml_order("A", page_seq=1, items=[ml_line("L", qty=1)])
    b = ml_order("A", page_seq=2, items=[ml_line("L", qty=1)])
    d = write_tables(spark, {"ml_order_records": [a, b]})
    assert order_jobs.merge_order_items_job(spark, d).first().quantity == 1


def test_negative_declared_shipping_without_shipment_gives_no_freight(spark):
    d = write_tables(spark, {"ml_order_records": [ml_order("A", fees=[fee("shipping_fee", -3)])]})
    assert "FRETE" not in {r.category for r in order_jobs.ml_fees(spark, d).collect()}


def test_fee_type_overrides_and_categories(spark):
    fees = [fee("comissao", 2), fee("SHIPPING_FEE", 4), fee("", 1), fee(None, 1)]
    d = write_tables(spark, {"ml_order_records": [ml_order("A", items=[ml_line("L", sale_fee=5)], fees=fees)]})
    got = {r.category: r.amount for r in order_jobs.ml_fees(spark, d).collect()}
    assert got == {"COMISSAO": Decimal("2.00"), "SHIPPING_FEE": Decimal("4.00"), "OUTROS": Decimal("2.00")}


def test_repeated_listing_merges_at_highest_price(spark):
    d = write_tables(
        spark, {"ml_order_records": [ml_order("A", items=[ml_line("L", qty=1, price=10), ml_line("L", qty=2, price=12)])]}
    )
    line = order_jobs.merge_order_items_job(spark, d).first()
    assert (line.quantity, line.unit_price) == (3, Decimal("12.00"))


def test_created_at_is_utc_and_fee_date_is_local(spark):
    o = ml_order("A", date_created="2026-04-20T23:30:00.000-04:00", items=[ml_line("L", sale_fee=1)])
    d = write_tables(spark, {"ml_order_records": [o]})
    created = order_jobs.ml_orders_to_star(spark, d).select(F.unix_micros("created_at")).first()[0]
    assert created == int(dt.datetime(2026, 4, 21, 3, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert order_jobs.ml_fees(spark, d).first().fee_date == dt.date(2026, 4, 20)


def test_last_arrival_gives_the_nickname(spark):
    newer = ml_order("N", position=0, buyer={"id": "5", "nickname": "new"})
    older = ml_order("O", position=1, buyer={"id": "5", "nickname": "old"})
    d = write_tables(spark, {"ml_order_records": [newer, older]})
    assert order_jobs.last_customer_job(spark, d).first().nickname == "old"


def test_shopee_sums_same_day_rows_while_ml_overwrites(spark):
    recs = []
    for i, cost in enumerate(["2", "3"]):
        recs.append({"campaign_id": "C", "store": "s1", "page_seq": 1, "position": i, "channel_id": 2,
                     "request_from": dt.date(2026, 1, 1), "request_to": dt.date(2026, 1, 15), "landed_at": T0,
                     "fields": {"date": "2026-01-05", "expense": cost}})
        recs.append({"campaign_id": "M", "store": "s1", "page_seq": 2, "position": i, "channel_id": 1,
                     "request_from": dt.date(2026, 1, 5), "request_to": dt.date(2026, 1, 5), "landed_at": T0,
                     "fields": {"date": "2026-01-05", "cost": cost}})
    d = write_tables(spark, {"ad_metric_records": recs})
    got = {r.campaign_id: r.cost for r in ads_jobs.union_ad_metrics(spark, d).collect()}
    assert got == {"SHP_C": Decimal("5.00"), "M": Decimal("3.00")}


def test_account_fallback_only_for_days_without_campaign_records(spark):
    recs = [{"campaign_id": "M", "store": "s1", "page_seq": 1, "position": 0, "channel_id": 1,
             "request_from": dt.date(2026, 1, 5), "request_to": dt.date(2026, 1, 5), "landed_at": T0,
             "fields": {"cost": "1"}}]
    acct = [{"request_date": dt.date(2026, 1, day), "store": "s1", "advertiser_id": "A", "landed_at": T0,
             "fields": {"cost": "7"}} for day in (5, 6)]
    d = write_tables(spark, {"ad_metric_records": recs, "ad_account_metrics": acct})
    got = [(r.metric_date, r.campaign_id) for r in ads_jobs.ads_account_fallback(spark, d).collect()]
    assert got == [(dt.date(2026, 1, 6), "CONSOLIDADO")]


def _charge(pos, period, source, ctype, label, amount, group=None):
    return {"period_key": period, "store": "s1", "page_seq": 1, "position": pos, "source": source,
            "billing_group": group, "landed_at": T0, "charge_type": ctype, "label": label,
            "amount": None if amount is None else Decimal(str(amount))}


def test_summary_blocks_details_even_when_unclassified(spark):
    charges = [_charge(0, "2026-01-01", "summary", "SALE_FEE", "Tarifa de venda", 5),
               _charge(1, "2026-01-01", "details", "STORAGE", "x", 9, "ML")]
    periods = [{"period_key": "2026-01-01", "store": "s1", "billing_group": "ML", "landed_at": T0}]
    d = write_tables(spark, {"billing_charges": charges, "billing_periods": periods})
    assert billing_jobs.monthly_operating_costs(spark, d).count() == 0


def test_charge_classification_rules(spark):
    charges = [_charge(0, "2026-01-01", "summary", "STORAGE", "", 10),
               _charge(1, "2026-01-01", "summary", " storage ", "", -4),
               _charge(2, "2026-01-01", "summary", "", "return to fulfillment", 1),
               _charge(3, "2026-01-01", "summary", "", "devolución de venta", 1)]
    d = write_tables(spark, {"billing_charges": charges})
    got = {r.position: (r.cost_type, r.amount) for r in billing_jobs.classify_charges(spark, d).collect()}
    assert got == {0: ("ARMAZENAMENTO_FULL", Decimal("10")), 1: ("ARMAZENAMENTO_FULL", Decimal("4")),
                   2: ("COLETA_FULL", Decimal("1"))}


def test_mid_month_key_in_final_month_is_excluded(spark):
    periods = [{"period_key": k, "store": "s1", "billing_group": "ML", "landed_at": T0}
               for k in ("2026-03-15", "2026-02-15", "2026-03-01")]
    d = write_tables(spark, {"billing_periods": periods})
    got = {r.period_key for r in billing_jobs.billing_periods_in_range(spark, d, "2026-01-01", "2026-03-31").collect()}
    assert got == {"2026-02-15", "2026-03-01"}


def test_cost_precedence_and_parsing(spark):
    rows = [{"row_num": 1, "store": "s1", "source": "sheet", "sku": "A", "cost": "12,5"},
            {"row_num": 2, "store": "s1", "source": "sheet", "sku": "B", "cost": "1.234,56"},
            {"row_num": 3, "store": "s1", "source": "sheet", "sku": "C", "cost": "10"},
            {"row_num": 4, "store": "s1", "source": "json", "sku": "C", "cost": "11"},
            {"row_num": 5, "store": "s1", "source": "sheet", "sku": "D", "cost": "10"},
            {"row_num": 6, "store": "s1", "source": "json", "sku": "D", "cost": "x"}]
    d = write_tables(spark, {"cost_lists": rows})
    got = {r.sku: (r.cost, r.winning_source) for r in product_jobs.merge_cost_sources(spark, d).collect()}
    assert got == {"A": (Decimal("12.5"), "sheet"), "C": (Decimal("11"), "json"), "D": (Decimal("10"), "sheet")}


def test_backward_windows_anchor_at_the_end(spark):
    r = spark.createDataFrame([("s", dt.date(2026, 1, 1), dt.date(2026, 2, 1))], "store string, start date, end date")
    got = [(x.window_from, x.window_to) for x in calendars.backward_windows(r).orderBy("window_no").collect()]
    assert got == [(dt.date(2026, 1, 1), dt.date(2026, 1, 2)), (dt.date(2026, 1, 3), dt.date(2026, 1, 17)),
                   (dt.date(2026, 1, 18), dt.date(2026, 2, 1))]


def test_calendars_of_reversed_ranges_are_empty(spark):
    r = spark.createDataFrame([("s", dt.date(2026, 2, 1), dt.date(2026, 1, 1))], "store string, start date, end date")
    assert calendars.day_spine(r).count() == 0
    assert calendars.backward_windows(r).count() == 0
    assert calendars.month_spine(r).count() == 0
    days = spark.createDataFrame([("s", dt.date(2026, 1, 1), dt.date(2026, 1, 31))], "store string, start date, end date")
    assert calendars.day_spine(days).count() == 31


def test_forward_windows_share_endpoints(spark):
    r = spark.createDataFrame([("s", 0, 3_000_000), ("t", 5, 5)], "store string, start bigint, end bigint")
    got = sorted((x.store, x.window_from, x.window_to) for x in calendars.forward_windows(r).collect())
    assert got == [("s", 0, 1_296_000), ("s", 1_296_000, 2_592_000), ("s", 2_592_000, 3_000_000), ("t", 5, 5)]
