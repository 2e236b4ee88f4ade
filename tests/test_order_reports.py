"""Reports on order lines, costs and customers, with expected rows written out. All orders are made up for these tests."""

from decimal import Decimal

from starloom.plans import report_jobs

from tests.landed import fee, listed, ml_line, ml_order, shopee_detail, shopee_item, write_tables


def money(*amounts):
    return tuple(Decimal(a) for a in amounts)


def buyer(number):
    return {"id": str(number), "nickname": "n"}


def tables():
    lines = [ml_line("b", "007a", qty=1, price=1), ml_line("a", "8", qty=1, price=1), ml_line("c", "nan", qty=1, price=1)]
    return {
        "ml_order_records": [
            ml_order("1", date_created="2026-01-05T10:00:00", buyer=buyer(5), paid=3, items=lines, fees=[fee("tax", "0.10")]),
            ml_order("2", date_created="2026-03-05T10:00:00", buyer=buyer(5), paid=4, page_seq=2,
                     items=[ml_line("a", "8", qty=2, price=0), ml_line("b", "007a", qty=0, price=0)], fees=[fee("tax", "-0.05")]),
            ml_order("3", date_created="2026-01-09T10:00:00", buyer=buyer(6), paid=5, page_seq=3),
            ml_order("4", date_created="2026-01-09T10:00:00", buyer=buyer(0), paid=9, page_seq=4),
        ],
        "shopee_order_details": [shopee_detail("x", buyer_id="7", items=[shopee_item("a", "8", qty=3, price=2), shopee_item("a", "8", price=4)])],
        "shopee_order_list": [listed("x")],
        "cost_lists": [
            {"row_num": 1, "store": "s1", "source": "json", "sku": "8", "cost": "0.25"},
            {"row_num": 2, "store": "s1", "source": "json", "sku": "7A", "cost": "2"},
            {"row_num": 3, "store": "s1", "source": "json", "sku": "07a", "cost": "3"},
        ],
    }


def test_fees_are_shared_to_the_cent(spark):
    found = {(r.order_id, r.listing_id): tuple(r)[4:] for r in report_jobs.order_line_profit(spark, write_tables(spark, tables())).collect()}
    assert found == {
        ("1", "a"): (1, *money("1.00", "0.04", "0.25", "0.71")),
        ("1", "b"): (1, *money("1.00", "0.03", "0.00", "0.97")),
        ("1", "c"): (1, *money("1.00", "0.03", "0.00", "0.97")),
        ("2", "a"): (2, *money("0.00", "-0.02", "0.50", "-0.48")),
        ("2", "b"): (1, *money("0.00", "-0.03", "0.00", "0.03")),
        ("x", "a"): (4, *money("10.00", "0.00", "1.00", "9.00")),
    }


def test_missing_costs_suggest_another_spelling(spark):
    found = report_jobs.missing_product_costs(spark, write_tables(spark, tables())).collect()
    assert [tuple(r) for r in found] == [("s1", "007a", 2, "07a", Decimal("3.0000"))]


def test_customers_return_by_month(spark):
    found = report_jobs.customer_retention(spark, write_tables(spark, tables())).where("channel_id = 1").collect()
    assert sorted((r.months_later, *tuple(r)[4:]) for r in found) == [
        (0, 2, 2, Decimal("8.00"), 1.0), (2, 2, 1, Decimal("4.00"), 0.5),
    ]


def test_counts_of_both_channels_loads(spark):
    found = {(r.channel_id, r.table_name): r.row_count for r in report_jobs.load_counts(spark, write_tables(spark, tables())).collect()}
    names = ("customers", "listings", "sales_orders", "order_items", "order_fees")
    assert [found[1, n] for n in names] == [3, 3, 4, 5, 2]
    assert [found[2, n] for n in names] == [1, 1, 1, 1, 0]
