"""Publishing: one writer at a time, stopped runs, parts by month, and store names that folder names escape."""

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans.loads import load_ad_metrics
from starloom.plans.warehouse import ConcurrentLoadError, new_warehouse, warehouse_at
from starloom.schemas import star_schema
from starloom.session import fresh_dir


def table_row(spark, table, **values):
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in star_schema(table).fields])
    return row.withColumns({name: F.lit(value) for name, value in values.items()})


def leave_unfinished(spark, wh):
    """What a publish leaves that was stopped before its entry was written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{wh._published(wh._number + 1)}/_temporary")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def test_store_names_read_back(spark):
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    names = ["loja:1", "d'agua", "a#1", "50%", "a b/c"]  # made up for the test
    for number, store in enumerate(names):
        wh.publish([wh.write_version("products", table_row(spark, "products", store=store, sku=str(number)), [store])])
    expected = sorted((s, str(i)) for i, s in enumerate(names))
    for opened in (wh, warehouse_at(spark, wh.root)):
        assert sorted((r.store, r.sku) for r in opened.read("products").collect()) == expected


def test_a_second_writer_gets_an_error(spark):
    root = fresh_dir(spark, "star")
    first, second = new_warehouse(spark, root), new_warehouse(spark, root)
    one, two = (wh.write_version("products", table_row(spark, "products", store=s), [s]) for wh, s in ((first, "a"), (second, "b")))
    first.publish([one])
    with pytest.raises(ConcurrentLoadError):
        second.publish([two])
    leave_unfinished(spark, first)
    with pytest.raises(ConcurrentLoadError):
        first.publish([two])
    restarted = warehouse_at(spark, root, after_stop=True)
    restarted.publish([two])
    assert {r.store for r in warehouse_at(spark, root).read("products").collect()} == {"a", "b"}


def files(wh, table):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{wh.root}/{table}") for f in names if f.endswith(".parquet")}


def test_a_load_rewrites_only_the_months_it_touches(spark):
    wh = new_warehouse(spark, fresh_dir(spark, "star"))

    def rows(*days, clicks):
        found = [table_row(spark, "ad_metrics", store="s", campaign_id="c", metric_date=day, clicks=clicks) for day in days]
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    load_ad_metrics(wh, rows("2026-01-05", "2026-02-05", clicks=1))
    before, state = files(wh, "ad_metrics"), wh.state()
    load_ad_metrics(wh, rows("2026-02-05", clicks=2))
    new = files(wh, "ad_metrics") - before
    assert new and all("month=2026-02" in name for name in new)
    assert wh.state()["ad_metrics", "s", "2026-01"] == state["ad_metrics", "s", "2026-01"]
    assert sorted((str(r.metric_date), r.clicks) for r in wh.read("ad_metrics").collect()) == [("2026-01-05", 1), ("2026-02-05", 2)]
