"""Loads move whole orders once, however large the tables are. All orders are made up for these tests."""

import re
from dataclasses import replace

import pytest

from starloom.plans.channels import ML, created_within
from starloom.plans.loads import load_channel, order_table_rows, prepare_channel, stage_channels
from starloom.plans.warehouse import new_warehouse
from starloom.session import fresh_dir
from starloom.sources.landed import Landed, as_instant

from tests.landed import fee, ml_line, ml_order, write_tables


@pytest.fixture
def landed(spark):
    """Two orders, read with plans as for tables that are too large to broadcast."""
    orders = [ml_order(str(i), page_seq=i, items=[ml_line("a", "8", "Panela")], fees=[fee("tax", "1")]) for i in (1, 2)]
    folder = write_tables(spark, {"ml_order_records": orders})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield Landed(spark, folder)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_orders_are_shuffled_once(landed):
    exchanges = re.findall(r"Exchange hashpartitioning.*\n.*", plan(ML.prepare(landed)))
    shuffles = plan(ML.prepare(landed)).count("Exchange hashpartitioning(store")
    assert exchanges and shuffles == 5  # whole orders; ids by order, by shipment, by order again; shipments


def test_first_load_joins_no_lines_or_fees(spark, landed):
    txn = new_warehouse(spark, fresh_dir(spark, "star")).begin()
    rows = order_table_rows(txn, [prepare_channel(ML, landed)])
    assert "Join" not in plan(rows["order_items"][0]) + plan(rows["order_fees"][0])
    assert {r.month for t in ("order_items", "order_fees") for r in rows[t][0].collect()} == {p[1] for p in rows["sales_orders"][1]}


def test_lines_and_fees_are_dealt_out_by_order(spark, landed):
    txn = new_warehouse(spark, fresh_dir(spark, "star")).begin()
    rows = order_table_rows(txn, [prepare_channel(ML, landed)])
    for table in ("order_items", "order_fees"):
        above, *below = plan(rows[table][0]).split("Exchange ")
        assert "Generate" in above and len(below) == 1 and "REBALANCE" in below[0]


def test_customers_of_all_channels_are_shuffled_once(spark, landed):
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    load_channel(wh, ML, landed)
    batches = [prepare_channel(ML, landed), prepare_channel(replace(ML, channel_id=3), landed)]
    rows, _ = order_table_rows(wh.begin(), batches, {"customers"})["customers"]
    assert plan(rows).count("Exchange hashpartitioning") == 1 and "Join" not in plan(rows)


def test_listings_of_all_channels_are_shuffled_once(spark, landed):
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    load_channel(wh, ML, landed)
    batches = [prepare_channel(ML, landed), prepare_channel(replace(ML, channel_id=3), landed)]
    rows, _ = order_table_rows(wh.begin(), batches, {"listings"})["listings"]
    assert plan(rows).count("Exchange hashpartitioning") == 1 and "Join" not in plan(rows)
    assert [(r.listing_id, r.channel_id) for r in rows.collect()] == [("a", 1)]


def test_prepared_orders_keep_no_columns_without_use(landed):
    assert not {"shipping", "shipping_id", "landed_at"} & set(ML.prepare(landed).columns)
    scans = re.findall(r"ReadSchema: (.*fee_details.*)", ML.prepare(landed)._jdf.queryExecution().toString())
    assert not any("shipping" in scan for scan in scans)


def test_second_loads_shuffle_stored_orders_only_to_their_months(spark):
    first, second = (
        [ml_order(i, page_seq=n, items=[ml_line("a")], status=status) for i in ids] for n, ids, status in ((1, "12", "paid"), (2, "23", "sent"))
    )
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    load_channel(wh, ML, Landed(spark, write_tables(spark, {"ml_order_records": first})))
    landed = Landed(spark, write_tables(spark, {"ml_order_records": second}))
    rows, _ = order_table_rows(wh.begin(), [prepare_channel(ML, landed)])["sales_orders"]
    assert "SortMergeJoin" not in plan(rows) and "Exchange hashpartitioning" not in plan(rows)
    assert sorted((r.order_id, r.status) for r in rows.collect()) == [("1", "paid"), ("2", "sent"), ("3", "sent")]


def test_second_loads_shuffle_no_lines_or_fees_by_order(spark):
    orders = [ml_order(str(i), page_seq=i, items=[ml_line("a")], fees=[fee("tax", str(i))]) for i in (1, 2)]
    landed, wh = Landed(spark, write_tables(spark, {"ml_order_records": orders})), new_warehouse(spark, fresh_dir(spark, "star"))
    load_channel(wh, ML, landed)
    rows = order_table_rows(wh.begin(), [prepare_channel(ML, landed)])
    for table in ("order_items", "order_fees"):
        assert "SortMergeJoin" not in plan(rows[table][0]) and "order_id" not in "".join(re.findall("hashpartitioning.*", plan(rows[table][0])))
        assert rows[table][0].count() == 2


def test_lines_and_fees_stay_in_the_month_of_their_stored_order(spark):
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    for found in ([("1", "2026-02-10", "1")], [("1", "2026-03-10", "5"), ("2", "2026-03-11", "7")]):
        orders = [
            ml_order(i, page_seq=n, date_created=f"{day}T10:00:00.000-00:00", items=[ml_line("a")], fees=[fee("tax", amount)])
            for n, (i, day, amount) in enumerate(found)
        ]
        load_channel(wh, ML, Landed(spark, write_tables(spark, {"ml_order_records": orders})))
    fees = wh.read("order_fees", with_month=True).where("category = 'TAX'").collect()
    assert sorted((r.order_id, r.month, int(r.amount)) for r in fees) == [("1", "2026-02", 5), ("2", "2026-03", 7)]
    lines = wh.read("order_items", with_month=True).collect()
    assert sorted((r.order_id, r.month) for r in lines) == [("1", "2026-02"), ("2", "2026-03")]


def test_whole_orders_are_not_sorted_before_their_shuffle(landed):
    steps = plan(ML.prepare(landed)).split("Exchange ")
    scans = [step for step in steps if "FileScan" in step and "fee_details" in step.split("FileScan")[1]]
    assert scans and not any(re.search("Sort|WindowGroupLimit", step.split("FileScan")[0]) for step in scans)


def noting(seen):
    """The channel, which notes the order records that its loads get."""

    def prepare(landed):
        seen.extend(landed.table("ml_order_records").orderBy("id").collect())
        return ML.prepare(landed)

    return replace(ML, prepare=prepare)


def test_loads_of_fees_move_no_titles(spark, landed):
    seen, wh = [], new_warehouse(spark, fresh_dir(spark, "star"))
    txn = wh.begin()
    stage_channels(txn, [noting(seen)], landed, {"sales_orders", "order_fees"})
    assert [(line["item"], line["quantity"]) for r in seen for line in r.order_items] == [(None, 1), (None, 1)]
    assert txn.read("order_fees").count() == 2


def test_loads_of_a_period_move_no_content_of_other_orders(spark):
    # The first order's last record lies outside the period, so neither of its records may load.
    days = [("1", 1, "2026-04-20"), ("1", 2, "2026-02-20"), ("2", 3, "2026-04-21")]
    orders = [ml_order(i, page_seq=n, date_created=f"{day}T10:00:00.000-00:00", items=[ml_line("a")]) for i, n, day in days]
    seen, landed = [], Landed(spark, write_tables(spark, {"ml_order_records": orders}))
    rows = created_within(noting(seen), as_instant("2026-04-01"), None).prepare(landed).collect()
    assert sorted((r.page_seq, r.order_items is None) for r in seen) == [(1, False), (2, True), (3, False)]
    assert [(r.id, len(r.order_items)) for r in rows] == [("2", 1)]
