"""The flat sales table and its CSV files. All orders and texts are made up for these tests."""

import datetime as dt
import glob
import tempfile
from decimal import Decimal

from starloom.plans.flat_sales import SALES_DDL, bi_export, export_sales, flat_sales, read_sales
from starloom.plans.order_jobs import merged_items_view
from starloom.sources.landed import Landed

from tests.landed import listed, ml_line, ml_order, shopee_detail, shopee_item, write_tables

AT = dt.datetime(2026, 1, 5, 10, 0, 0, 123456)
AWKWARD = [
    "", None, " outer ", "a,b", '"', '""', 'say "so"', "\\", 'end\\"', "\t", "two\nlines", "\r", "\r\n", "é", "é", " ", "null", "\\N", "#",
]


def test_lines_carry_their_names(spark):
    folder = write_tables(spark, {
        "ml_order_records": [
            ml_order("1", date_created="2026-01-05T10:00:00+00:00", buyer={"id": "7", "nickname": 'Ana "A", B'},
                     items=[ml_line("a", " 8.0 ", "Panela\nInox", qty=2, price=3), ml_line("b", "nan", None, price=1)]),
            ml_order("2", date_created=None, page_seq=2, buyer={"id": "x", "nickname": "no number"}, items=[ml_line("c", "9", "Copo")]),
        ],
        "shopee_order_details": [shopee_detail("y", create_time=1767614400, items=[shopee_item("a", "9", "Copo", price=2)])],
        "shopee_order_list": [listed("y")],
        "cost_lists": [{"row_num": 1, "store": "s1", "source": "json", "sku": "9", "cost": "0.25"}],
    })
    found = {(r.channel_name, r.listing_id): r for r in bi_export(spark, folder).collect()}
    assert set(found) == {("Mercado Livre", "a"), ("Mercado Livre", "b"), ("Mercado Livre", "c"), ("Shopee", "a")}
    pan, lost, cup, shopee = (found[key] for key in sorted(found))
    assert (pan.nickname, pan.title, pan.quantity, pan.unit_price) == ('Ana "A", B', "Panela\nInox", 2, Decimal("3.00"))
    assert pan.created_at == dt.datetime(2026, 1, 5, 10) and pan.unit_cost == Decimal("0.00") and pan.product_id
    assert (lost.product_id, lost.unit_cost) == (None, None)
    assert (cup.customer_id, cup.nickname, cup.created_at, cup.unit_cost) == (None, None, None, Decimal("0.25"))
    assert (shopee.product_id, shopee.unit_cost) == ("9", Decimal("0.25"))


def test_files_give_every_text_back_and_a_second_export_replaces_the_first(spark):
    rows = [
        (f"00{n % 2}", text, str(n), AT, text, n, text, text, text, text, text, n, Decimal("1.10"), None)
        for n, text in enumerate(AWKWARD)
    ]
    folder = tempfile.mkdtemp(prefix="sales-")
    sales = spark.createDataFrame(rows, SALES_DDL)
    assert export_sales(sales, folder) == 1
    assert sorted(map(tuple, read_sales(spark, folder).collect()), key=lambda r: r[5]) == rows
    assert len(glob.glob(f"{folder}/export=*/folder=*")) == 2
    export_sales(sales.where("customer_id = 3"), folder)
    assert [tuple(r) for r in read_sales(spark, folder).collect()] == [rows[3]]


def test_an_export_without_rows_reads_back_empty(spark):
    assert bi_export(spark, write_tables(spark, {})).isEmpty()


def test_one_row_per_order_line(spark, data_root):
    for name in ("sf0.001", "odd"):
        landed = Landed(spark, f"{data_root}/{name}")
        found, lines = flat_sales(landed), merged_items_view(landed)
        assert found.count() == lines.count()
        back = bi_export(spark, f"{data_root}/{name}")
        assert back.exceptAll(found).isEmpty() and found.exceptAll(back).isEmpty()
