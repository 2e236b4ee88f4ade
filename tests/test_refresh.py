"""Refreshes with a failing channel, of some stores only, and what they need from cost lists and new folders."""

from dataclasses import replace

import pytest

from starloom.plans.channels import CHANNELS, ML
from starloom.plans.function_jobs import truncate_text_report
from starloom.plans.loads import create_star_schema, load_channel
from starloom.plans.warehouse import warehouse_at
from starloom.schemas import STAR_DDL, star_schema
from starloom.session import fresh_dir
from starloom.sources.costs import MissingColumnError
from starloom.sources.landed import Landed, read_landed

from tests.landed import  ml_order, write_tables


def rows(wh, table, where="true"):
    return sorted(map(str, wh.read(table).where(where).collect()))


def test_star_schema_creates_what_is_missing_only(spark):
    root = fresh_dir(spark, "star")
    create_star_schema(warehouse_at(spark, root), CHANNELS[:1], ["s:1"])
    opened = warehouse_at(spark, root)
    assert {t: opened.read(t).count() for t in STAR_DDL} == {t: int(t == "channels") for t in STAR_DDL}
    for table in STAR_DDL:  # the declared types are on disk
        version = opened.state()[table, "*", "all"]
        assert spark.read.parquet(f"{root}/{table}/v={version}").schema == star_schema(table)
    create_star_schema(opened, CHANNELS, ["s:1", "t"])
    names = {1: "Mercado Livre", 2: "Shopee"}
    every = sorted((s, i, name) for s in ("s:1", "t") for i, name in names.items())
    assert sorted(map(tuple, opened.read("channels").collect())) == every
    state = opened.state()
    create_star_schema(opened, CHANNELS[:1], ["t"])
    assert opened.state() == state
    load_channel(opened, ML, Landed(spark, write_tables(spark, {"ml_order_records": [ml_order("1", "t")]})))
    assert opened.read("sales_orders").count() == 1


def test_a_cost_list_needs_its_columns(spark):
    for header, fails in ((" SKU ", False), ("code", True)):
        root = fresh_dir(spark, "costs")
        table = spark.createDataFrame([("s1", "sheet", "A", "1,5")], ["store", "source", header, "Cost"])
        table.write.parquet(f"{root}/cost_lists.parquet")
        if fails:
            with pytest.raises(MissingColumnError):
                read_landed(spark, root, "cost_lists")
        else:
            assert read_landed(spark, root, "cost_lists").select("row_num", "sku", "cost").first() == (None, "A", "1,5")


def test_the_text_report_shows_what_the_table_stores(spark):
    buyers = ["", "Ana", "x" * 101]  # made up for the test
    orders = [ml_order(str(i), buyer={"id": str(i), "nickname": name}) for i, name in enumerate(buyers)]
    report = truncate_text_report(spark, write_tables(spark, {"ml_order_records": orders}))
    found = {r.raw_text: (r.text, r.was_cut) for r in report.collect()}
    assert found == {"": ("CLIENTE NÃO INFORMADO", False), "Ana": ("Ana", False), "x" * 101: ("x" * 100, True)}
