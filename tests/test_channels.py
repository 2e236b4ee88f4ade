"""Channel projections on small landed records, restating the marketplace adapter cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starloom.plans import order_jobs, product_jobs
from starloom.plans.channels import ML, SHOPEE, orders_to_star
from starloom.sources.landed import Landed
from tests.landed import escrow, fee, listed, ml_line, ml_order, shipment, shopee_detail, shopee_item, write_tables


def _ml_example():
    return ml_order(
        "12345",
        total=200,
        paid=220,
        buyer={"id": "999", "nickname": "fulano"},
        shipping={"id": "S1"},
        items=[ml_line("MLB1", sku="1234.0", title="Produto A", ltype="gold_special", qty=2, price=100, sale_fee=5)],
        fees=[fee("shipping_fee", 15)],
    )


def test_ml_order_header_line_fees_and_customer(spark):
    d = write_tables(spark, {"ml_order_records": [_ml_example()], "ml_shipments": [shipment("S1", base=18)]})
    order = order_jobs.ml_orders_to_star(spark, d).first()
    assert (order.order_id, order.channel_id, order.goods_amount, order.origin) == (
        "12345", 1, Decimal("200.00"), "MERCADO LIVRE",
    )
    line = order_jobs.ml_items(spark, d).first()
    assert (line.order_id, line.listing_id, line.quantity, line.unit_price) == ("12345", "MLB1", 2, Decimal("100.00"))
    fees = {r.category: r for r in order_jobs.ml_fees(spark, d).collect()}
    assert fees["COMISSAO"].amount == Decimal("5.00")
    assert fees["FRETE"].amount == Decimal("18.00")
    assert all(r.fee_id.startswith("ML-12345-") for r in fees.values())
    cust = order_jobs.ml_customers(spark, d).first()
    assert (cust.customer_id, cust.nickname) == (999, "fulano")


def test_empty_input_gives_empty_tables(spark):
    d = write_tables(spark, {})
    L = Landed(spark, d)
    for spec in (ML, SHOPEE):
        bundle = orders_to_star(spec, spec.prepare(L))
        for name, df in bundle.as_dict().items():
            assert df.count() == 0, (spec.name, name)


def test_two_orders_give_two_lines(spark):
    second = _ml_example()
    second["id"] = "99999"
    second["position"] = 1
    d = write_tables(spark, {"ml_order_records": [_ml_example(), second]})
    assert order_jobs.merge_order_items_job(spark, d).count() == 2
    assert order_jobs.ml_orders_to_star(spark, d).count() == 2


def _shopee_example():
    return shopee_detail(
        "SHP1", total="50.00", buyer_id="5", buyer_name="beltrano",
        items=[shopee_item("7", sku="777", name="Produto B", qty=1, price=50)],
    )


def test_shopee_order_paid_amount_and_fees(spark):
    income = {
        "commission_fee": 4, "service_fee": 1, "actual_shipping_fee": 7, "fbs_fee": 0,
        "seller_transaction_fee": 0.5, "buyer_total_amount": 60,
    }
    d = write_tables(
        spark,
        {
            "shopee_order_details": [_shopee_example()],
            "shopee_order_list": [listed("SHP1")],
            "shopee_escrow": [escrow("SHP1", income=income)],
        },
    )
    order = order_jobs.shopee_orders_to_star(spark, d).first()
    assert (order.order_id, order.channel_id, order.goods_amount, order.buyer_paid, order.origin) == (
        "SHP1", 2, Decimal("50.00"), Decimal("60.00"), "SHOPEE",
    )
    assert order.created_at.replace(tzinfo=None) == dt.datetime(2024, 4, 24, 23, 6, 40)
    fees = {r.category: r.amount for r in order_jobs.shopee_fees(spark, d).collect()}
    assert fees == {
        "COMISSAO": Decimal("4.00"), "TAXA_SERVICO": Decimal("1.00"), "FRETE": Decimal("7.00"),
        "TAXA_TRANSACAO": Decimal("0.50"),
    }
    assert all(r.fee_id.startswith("SHP-SHP1-") for r in order_jobs.shopee_fees(spark, d).collect())


def test_shopee_order_without_items_or_settlement(spark):
    d = write_tables(
        spark,
        {"shopee_order_details": [shopee_detail("X1", items=None)], "shopee_order_list": [listed("X1")]},
    )
    order = order_jobs.shopee_orders_to_star(spark, d).first()
    assert order.goods_amount == Decimal("0.00")
    assert order_jobs.shopee_fees(spark, d).count() == 0


def _listing_orders(skus_titles):
    rows = []
    for i, (sku, title) in enumerate(skus_titles):
        rows.append(ml_order(f"O{i}", position=i, items=[ml_line(f"L{i}", sku=sku, title=title)]))
    return rows


def test_products_consolidate_across_channels(spark):
    d = write_tables(
        spark,
        {
            "ml_order_records": _listing_orders([("1234", "A"), ("5678", "B")]),
            "shopee_order_details": [shopee_detail("S1", items=[shopee_item("9", sku="1234", name="C")])],
            "shopee_order_list": [listed("S1")],
        },
    )
    products = {r.product_id: r for r in product_jobs.consolidate_products(spark, d).collect()}
    assert set(products) == {"1234", "5678"}
    assert products["1234"].unit_cost == Decimal("0.00")


def test_products_normalise_and_drop_blank_skus(spark):
    d = write_tables(spark, {"ml_order_records": _listing_orders([("999.0", "A"), ("", "B"), ("abc", "C")])})
    assert {r.product_id for r in product_jobs.consolidate_products(spark, d).collect()} == {"999", "abc"}


def test_products_of_no_input(spark):
    d = write_tables(spark, {})
    assert product_jobs.consolidate_products(spark, d).count() == 0
