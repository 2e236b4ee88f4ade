"""Properties of the star loads: idempotent reloads, store isolation, upsert rules, transactions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators.upsert import replace_children, upsert
from starloom.plans.channels import ML, SHOPEE
from starloom.plans.loads import apply_costs, load_channel, load_products
from starloom.plans.warehouse import new_warehouse, warehouse_at
from starloom.session import fresh_dir
from starloom.sources.landed import Landed

TABLES = ["customers", "listings", "sales_orders", "order_items", "order_fees"]


def snapshot(wh):
    return {t: sorted(map(tuple, wh.read(t).collect())) for t in TABLES}


def test_loading_twice_equals_loading_once(spark, data_root):
    L = Landed(spark, f"{data_root}/sf0.001")
    wh = new_warehouse(spark, fresh_dir(spark, "t-star"))
    load_channel(wh, ML, L)
    once = snapshot(wh)
    load_channel(wh, ML, L)
    assert snapshot(wh) == once
    reopened = warehouse_at(spark, wh.root)
    assert snapshot(reopened) == once


def test_a_store_load_leaves_other_stores_unchanged(spark, data_root):
    whole = Landed(spark, f"{data_root}/sf0.001")
    wh = new_warehouse(spark, fresh_dir(spark, "t-star"))
    load_channel(wh, ML, whole)
    before = wh.read("sales_orders").filter(F.col("store") != "loja_aurora").collect()

    class OneStore(Landed):
        def table(self, name):
            return super().table(name).filter(F.col("store") == "loja_aurora")

    load_channel(wh, SHOPEE, OneStore(spark, f"{data_root}/sf0.001"))
    after = wh.read("sales_orders").filter((F.col("store") != "loja_aurora")).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_channel_loads_share_one_order_table(spark, data_root):
    L = Landed(spark, f"{data_root}/sf0.001")
    wh = new_warehouse(spark, fresh_dir(spark, "t-star"))
    load_channel(wh, ML, L)
    n_ml = wh.read("sales_orders").count()
    load_channel(wh, SHOPEE, L)
    counts = {r.channel_id: r["count"] for r in wh.read("sales_orders").groupBy("channel_id").count().collect()}
    assert counts[1] == n_ml and counts[2] > 0


def test_stored_unit_cost_survives_a_product_upsert(spark):
    wh = new_warehouse(spark, fresh_dir(spark, "t-star"))
    prod = spark.createDataFrame([("s", "P", "P", "d", Decimal("0.00"))],
                                 "store string, product_id string, sku string, description string, unit_cost decimal(18,2)")
    load_products(wh, prod)
    report = apply_costs(wh, spark.createDataFrame([("s", "P", Decimal("7"))], "store string, sku string, cost decimal(18,4)"))
    assert report.extra["updated_products"] == 1
    load_products(wh, prod.withColumn("description", F.lit("new")))
    row = wh.read("products").first()
    assert (row.unit_cost, row.description) == (Decimal("7.00"), "new")


def test_upsert_updates_listed_columns_even_to_null(spark):
    schema = "k string, a string, b string"
    stored = spark.createDataFrame([("1", "x", "y"), (None, "n", "n"), ("2", "p", "q")], schema)
    batch = spark.createDataFrame([("1", None, "Y"), (None, "m", "m"), ("3", "new", "new")], schema)
    got = sorted(map(tuple, upsert(stored, batch, ["k"], ["a"]).collect()), key=str)
    assert got == sorted([("1", None, "y"), (None, "m", "n"), ("2", "p", "q"), ("3", "new", "new")], key=str)


def test_replace_children_empties_a_parent_without_new_children(spark):
    stored = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o2", "c")], "order_id string, x string")
    parents = spark.createDataFrame([("o1",)], "order_id string")
    batch = spark.createDataFrame([], "order_id string, x string")
    got = sorted(map(tuple, replace_children(stored, batch, parents, ["order_id"]).collect()))
    assert got == [("o2", "c")]


def test_staged_versions_are_invisible_until_commit(spark):
    wh = new_warehouse(spark, fresh_dir(spark, "t-star"))
    txn = wh.begin()
    rows = spark.createDataFrame([("s", "P", "P", "d", Decimal("1.00"))],
                                 "store string, product_id string, sku string, description string, unit_cost decimal(18,2)")
    txn.stage("products", rows, ["s"])
    assert txn.read("products").count() == 1
    assert wh.read("products").count() == 0
    txn.publish()
    assert warehouse_at(spark, wh.root).read("products").count() == 1


def test_timestamps_round_trip(spark, data_root):
    L = Landed(spark, f"{data_root}/sf0.001")
    wh = new_warehouse(spark, fresh_dir(spark, "t-star"))
    load_channel(wh, ML, L)
    from starloom.plans.order_jobs import ml_order_headers

    a = ml_order_headers(L).select("store", "order_id", F.unix_micros("created_at").alias("t"))
    b = wh.read("sales_orders").select("store", "order_id", F.unix_micros("created_at").alias("t"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_each_entry_holds_the_whole_state(spark):
    wh = new_warehouse(spark, fresh_dir(spark, "t-star"))
    schema = "store string, product_id string, sku string, description string, unit_cost decimal(18,2)"
    for i in range(5):
        rows = spark.createDataFrame([(f"s{i % 3}", "P", "P", f"d{i}", Decimal("1.00"))], schema)
        txn = wh.begin()
        txn.stage("products", rows, [f"s{i % 3}"])
        txn.publish()
    fresh = warehouse_at(spark, wh.root)
    assert fresh.state() == wh.state()
    assert sorted((r.store, r.description) for r in fresh.read("products").collect()) == [("s0", "d3"), ("s1", "d4"), ("s2", "d2")]
