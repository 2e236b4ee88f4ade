"""Reports for pricing and purchasing, with expected rows written out. All orders are made up for these tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from starloom.plans import product_reports, report_jobs

from tests.landed import fee, listed, ml_line, ml_order, shopee_detail, shopee_item, write_tables


def money(*amounts):
    return tuple(Decimal(a) for a in amounts)


def tables():
    pot = ml_line("a", "8", "Panela Inox Azul", qty=2, price=3)
    return {
        "ml_order_records": [
            ml_order("1", date_created="2026-01-05T10:00:00", paid=10, fees=[fee("tax", "1"), fee("rebate", "-0.50")],
                     items=[pot, ml_line("a", "8", "Panela Inox Azul", price=1), ml_line("b", "9", "Copo", price=3)]),
            ml_order("2", date_created="2026-01-31T23:30:00-03:00", page_seq=2, items=[ml_line("c", "nan", "AZUL, panela ínox!", price=5)]),
            ml_order("3", date_created=None, page_seq=3, items=[ml_line("b", "9", "Copo"), ml_line("d", None, None)]),
        ],
        "shopee_order_details": [
            shopee_detail("x", create_time=1767614400, items=[shopee_item("s", "9", "Copo", price=2), shopee_item("t", "8", "Panela", price=1)])
        ],
        "shopee_order_list": [listed("x")],
        "cost_lists": [{"row_num": 1, "store": "s1", "source": "json", "sku": "8", "cost": "0.25"}],
        "billing_periods": [{"store": "s1", "period_key": "2026-01-01", "billing_group": "ML"}],
        "billing_charges": [
            {"store": "s1", "period_key": f"2026-0{month}-01", "page_seq": month, "position": 0, "source": "summary",
             "charge_type": "CFF", "label": "Tarifa de envios Full", "amount": Decimal(amount)}
            for month, amount in ((1, "1.00"),)
        ],
    }


def test_fees_by_category_and_month(spark):
    found = product_reports.fee_ledger_by_month(spark, write_tables(spark, tables())).collect()
    assert sorted((r.category, r.amount, r.sales, r.share) for r in found) == [
        ("REBATE", Decimal("-0.50"), Decimal("10.00"), -0.05), ("TAX", Decimal("1.00"), Decimal("10.00"), 0.1),
    ]


def test_margin_counts_each_price(spark):
    found = product_reports.product_margin_by_month(spark, write_tables(spark, tables())).collect()
    assert {r.product_id: tuple(r)[3:] for r in found} == {
        "8": (4, *money("8.00", "1.00", "7.00")), "9": (2, *money("5.00", "0.00", "5.00")),
    }


def test_store_costs_are_shared_to_the_cent(spark, data_root):
    folder = write_tables(spark, tables())
    for d in (folder, f"{data_root}/odd"):
        shared = product_reports.product_net_profit(spark, d)
        net = "revenue - fees - product_cost - ad_share - operating_share"
        assert shared.where(f"net_profit is distinct from {net}").isEmpty()
        sums = shared.groupBy("store", "month").agg(F.sum("ad_share").alias("ads"), F.sum("operating_share").alias("operating"))
        both = report_jobs.monthly_store_totals(spark, d).join(sums, ["store", "month"], "full")
        assert both.where("coalesce(ads, 0) != coalesce(ad_cost, 0) or coalesce(operating, 0) != coalesce(operating_costs, 0)").isEmpty()
    months = {(r.month.month, r.product_id): r.revenue for r in product_reports.product_net_profit(spark, folder).collect()}
    assert months == {(1, "8"): Decimal("8.00"), (1, "9"): Decimal("5.00"), (2, ""): Decimal("5.00")}


def test_products_in_one_order(spark):
    found = product_reports.products_bought_together(spark, write_tables(spark, tables())).collect()
    assert [tuple(r) for r in found] == [("s1", "8", "9", 2, 2, 3, 1.0)]


def test_titles_suggest_products(spark):
    found = product_reports.suggest_skus(spark, write_tables(spark, tables())).collect()
    assert {r.listing_id: tuple(r)[4:] for r in found} == {"c": (1, "8", 1.0, 1), "d": (1, None, None, 0)}


def test_forecast_beats_the_last_three_months(spark, data_root):
    d, key = f"{data_root}/sf0.01", ["store", "product_id"]
    forecast = product_reports.demand_forecast(spark, d)
    assert forecast.where("units_forecast is null or units_forecast < 0").isEmpty()
    sales = product_reports.product_margin_by_month(spark, d).select(*key, "month", "units")
    last = sales.where("month >= '2026-01-01' and month < '2026-04-01'").groupBy(*key).agg((F.sum("units") / 3).alias("mean"))
    rows = forecast.join(sales, [*key, "month"], "left").join(last, key, "left").fillna(0)
    ours, plain = rows.agg(F.avg(F.expr("pow(units_forecast - units, 2)")), F.avg(F.expr("pow(mean - units, 2)"))).first()
    assert ours <= 0.9 * plain


def test_forecast_ignores_later_sales(spark):
    made_up = tables()
    before = product_reports.demand_forecast(spark, write_tables(spark, made_up)).collect()
    later = ml_order("9", date_created="2026-04-02T10:00:00", page_seq=9, items=[ml_line("a", "8", "Panela Inox Azul", qty=99)])
    made_up["ml_order_records"].append(later)
    assert sorted(product_reports.demand_forecast(spark, write_tables(spark, made_up)).collect()) == sorted(before)
    assert len(before) == 6


def test_empty_tables(spark):
    folder = write_tables(spark, {})
    for job in (
        product_reports.fee_ledger_by_month, product_reports.product_net_profit, product_reports.products_bought_together,
        product_reports.suggest_skus, product_reports.demand_forecast,
    ):
        assert job(spark, folder).isEmpty()


def test_equal_titles_are_not_compared(spark, monkeypatch):
    compared, similar = [], product_reports.similar_word_sets

    def watched(sets):
        compared.extend(tuple(r.words) for r in sets.where("asked").collect())
        return similar(sets)

    monkeypatch.setattr(product_reports, "similar_word_sets", watched)
    made_up = tables()
    made_up["ml_order_records"].append(ml_order("4", page_seq=4, items=[ml_line("e", "", "Panela inox preta")]))
    found = {r.listing_id: tuple(r)[5:] for r in product_reports.suggest_skus(spark, write_tables(spark, made_up)).collect()}
    assert found == {"c": ("8", 1.0, 1), "d": (None, None, 0), "e": ("8", 0.5, 1)}
    assert compared == [("inox", "panela", "preta")]


def test_forecast_reads_orders_once(spark):
    forecast = product_reports.demand_forecast(spark, write_tables(spark, tables()))
    assert not [f for f in forecast.inputFiles() if "ml_order_records" in f]
