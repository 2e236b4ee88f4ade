"""Reports over the star data: margins, monthly totals, ad return, landing quality and buyer activity.

Each report aggregates with partial (map-side) aggregation before its
shuffle; joins to small per-store totals are broadcast only where the side
is bounded by stores x channels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import money, normalize_sku, parse_iso_timestamp, utc_date, utc_month
from starloom.operators import products as prod
from starloom.operators.latest import distinct_slots
from starloom.operators.sharing import cents, share_out
from starloom.plans.ads_jobs import ad_metrics_view
from starloom.plans.billing_jobs import DEFAULT_END, DEFAULT_START, monthly_view
from starloom.plans.order_facts import order_facts
from starloom.plans.order_jobs import listings_view, merged_items_view, sales_orders_view
from starloom.schemas import MONEY
from starloom.session import ensure_utc
from starloom.sources.landed import Landed

TOP_SKUS = 10


def _landed(spark: SparkSession, tables_dir: str, share: bool = False) -> Landed:
    """Landed tables for a report.

    Report branches read the current orders with different columns, so each
    scans and shuffles only its own columns; together they move about one
    wide copy. Materializing the current orders once (``share=True``) adds
    a full write and read and was slower when measured, so it is opt-in.
    """
    ensure_utc(spark)
    return Landed(spark, tables_dir, share=share)


def listing_costs(L: Landed, *columns: str) -> DataFrame:
    """Each listing's normalised SKU and its product's unit cost, as a full refresh leaves it, beside some of its columns.

    Every usable SKU of a listing is a product; a product that no cost list prices costs 0. Listings without a usable
    SKU have no product, so their cost is null.
    """
    listings = listings_view(L).select("store", "channel_id", "listing_id", *columns, normalize_sku("sku").alias("product_sku"))
    costs = prod.merge_cost_sources(L.table("cost_lists")).select("store", F.col("sku").alias("product_sku"), "cost")
    usable = (F.col("product_sku") != "") & (F.lower("product_sku") != "nan")
    return listings.join(costs, ["store", "product_sku"], "left").select(
        "store", "channel_id", "listing_id", *columns, "product_sku",
        F.when(usable, money(F.coalesce("cost", F.lit(0)))).alias("unit_cost"),
    )


def order_lines(facts: DataFrame, *columns: str) -> DataFrame:
    """One row per merged order line, beside some columns of its order; an order without lines gives one empty row."""
    return facts.select("store", "channel_id", "order_id", *columns, F.explode_outer("lines").alias("line")).select(
        "store", "channel_id", "order_id", *columns, "line.*"
    )


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each channel's load produces for each of its five star tables, per store (zeros kept)."""
    facts = order_facts(_landed(spark, tables_dir))
    group = ["store", "channel_id"]
    counted = {"sales_orders": F.lit(1), "order_items": F.size(F.coalesce("lines", F.array())), "order_fees": F.col("n_fees")}
    per_order = F.array(*[F.struct(F.lit(t).alias("table_name"), n.alias("row_count")) for t, n in counted.items()])
    rows = facts.select(*group, F.inline(per_order)).groupBy(*group, "table_name").agg(F.sum("row_count").alias("row_count"))
    # Customers and listings have one row per id, so their ids are reduced first, then counted. A listing that counts
    # nothing gives stores without lines their row.
    entry = "array<struct<table_name: string, id: string, n: int>>"
    customer = F.array(F.struct(F.lit("customers"), F.col("customer_id").cast("string"), F.lit(1))).cast(entry)
    listings = F.transform("lines", lambda line: F.struct(F.lit("listings"), line["listing_id"], F.lit(1))).cast(entry)
    none = F.array(F.struct(F.lit("listings"), F.lit(None).cast("string"), F.lit(0))).cast(entry)
    ids = F.concat(customer, F.coalesce(listings, none), none)
    known = facts.select(*group, F.inline(ids)).distinct().groupBy(*group, "table_name").agg(F.sum("n").alias("row_count"))
    return rows.unionByName(known).select("store", "channel_id", "table_name", F.col("row_count").cast("bigint").alias("row_count"))


def order_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: buyer paid less marketplace fees less product cost, with uncosted line counts."""
    L = _landed(spark, tables_dir)
    lines = order_lines(order_facts(L), "buyer_paid", "fees").join(
        listing_costs(L), ["store", "channel_id", "listing_id"], "left"
    )
    # What belongs to the order is equal on all of its lines.
    orders = lines.groupBy("store", "channel_id", "order_id").agg(
        F.max("buyer_paid").alias("buyer_paid"),
        F.max("fees").alias("fees"),
        F.sum(F.coalesce(F.col("quantity") * F.col("unit_cost"), F.lit(0))).cast(MONEY).alias("product_cost"),
        F.count_if(F.col("listing_id").isNotNull() & F.col("unit_cost").isNull()).cast("int").alias("uncosted_lines"),
    )
    margin = (F.col("buyer_paid") - F.col("fees") - F.col("product_cost")).cast(MONEY)
    return orders.select(
        "store", "channel_id", "order_id", "buyer_paid", "fees", "product_cost", margin.alias("margin"), "uncosted_lines"
    )


def line_profits(L: Landed) -> DataFrame:
    """Every merged order line with its order's ``created_at``, its product and the amounts of ``order_line_profit``."""
    lines = order_lines(order_facts(L), "fees", "created_at").where("listing_id is not null")
    order = ["store", "channel_id", "order_id"]
    unsold = F.sum("revenue").over(Window.partitionBy(*order)) == 0
    shared = share_out(
        lines, "fees", F.when(unsold, F.lit(1)).otherwise(cents("revenue")), "fee_share", order, [F.desc("revenue"), F.asc("listing_id")]
    )
    cost = (F.col("quantity") * F.coalesce("unit_cost", F.lit(0))).cast(MONEY)
    return (
        shared.join(listing_costs(L), ["store", "channel_id", "listing_id"], "left")
        .withColumn("product_cost", cost)
        .withColumn("profit", (F.col("revenue") - F.col("fee_share") - F.col("product_cost")).cast(MONEY))
    )


def order_line_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order line: its revenue less its share of the order's marketplace fees and less its product cost.

    Fees are shared by revenue (equally where an order has none) and rounded half up to cents. What rounding leaves
    over goes to the line with the greatest revenue, so an order's shares add up to its fees exactly.
    """
    return line_profits(_landed(spark, tables_dir)).select(
        "store", "channel_id", "order_id", "listing_id", "quantity", "revenue", "fee_share", "product_cost", "profit"
    )


def missing_product_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold products that no cost list prices, with units sold and the listed cost that probably means them.

    A listed SKU probably means a product when both are equal in lower case and without leading zeros; of several,
    the first by code points is taken.
    """
    L = _landed(spark, tables_dir)
    costs = prod.merge_cost_sources(L.table("cost_lists")).select("store", "sku", "cost")
    listings = prod.valid_product_skus(listings_view(L)).select(
        "store", "channel_id", "listing_id", F.col("product_sku").alias("product_id")
    )
    unpriced = listings.join(costs.select("store", F.col("sku").alias("product_id")), ["store", "product_id"], "left_anti")
    units = merged_items_view(L).groupBy("store", "channel_id", "listing_id").agg(F.sum("quantity").alias("units"))
    sold = unpriced.join(units, ["store", "channel_id", "listing_id"], "left")
    products = sold.groupBy("store", "product_id").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))

    def folded(sku: str):
        return F.regexp_replace(F.lower(sku), "^0+", "").alias("folded")

    named = costs.where("sku != ''").select("store", folded("sku"), "sku", "cost")
    close = named.groupBy("store", "folded").agg(F.min(F.struct("sku", "cost")).alias("found"))
    return products.select("*", folded("product_id")).join(close, ["store", "folded"], "left").select(
        "store", "product_id", "units", F.col("found.sku").alias("suggested_sku"), F.col("found.cost").alias("suggested_cost")
    )


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, channel and month of first purchase: who buys again how many months later, and what they pay.

    Orders are first reduced to one row per customer and month, so a buyer with very many orders is a small group.
    """
    customer = ["store", "channel_id", "customer_id"]
    cohort = ["store", "channel_id", "first_month"]
    orders = sales_orders_view(_landed(spark, tables_dir)).where("created_at is not null and customer_id != 0")
    months = orders.groupBy(*customer, utc_month("created_at").alias("month")).agg(F.sum("buyer_paid").alias("paid"))
    started = months.withColumn("first_month", F.min("month").over(Window.partitionBy(*customer)))
    later = F.months_between("month", "first_month").cast("int")
    activity = started.groupBy(*cohort, later.alias("months_later")).agg(
        F.count("*").alias("n_active"), F.sum("paid").cast(MONEY).alias("total_paid")
    )
    # Every customer is active in the cohort's own month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy(*cohort))
    return activity.withColumn("n_customers", size).select(
        *cohort, "months_later", "n_customers", "n_active", "total_paid",
        (F.col("n_active") / F.col("n_customers")).alias("retention"),
    )


def month_totals(*parts: tuple[str, DataFrame]) -> DataFrame:
    """Amounts summed per store and month, one column per part; parts have ``store``, ``month`` and ``amount``."""
    names = [name for name, _ in parts]
    rows = [
        df.where("month is not null").select(
            "store", "month", *[(F.col("amount") if n == name else F.lit(0)).cast(MONEY).alias(n) for n in names]
        )
        for name, df in parts
    ]
    return reduce(DataFrame.unionByName, rows).groupBy("store", "month").agg(*[F.sum(n).cast(MONEY).alias(n) for n in names])


def by_month(rows: DataFrame, amount: str) -> DataFrame:
    """``amount`` of rows with a ``metric_date``, by the first day of its month."""
    return rows.select("store", F.trunc("metric_date", "MM").alias("month"), F.col(amount).alias("amount"))


def monthly_overheads(L: Landed, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per store and month: ``ad_cost``, and ``operating_costs`` billed from start to end."""
    return month_totals(
        ("ad_cost", by_month(ad_metrics_view(L), "cost")), ("operating_costs", by_month(monthly_view(L, start, end), "amount"))
    )


def monthly_store_totals(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Per store and month: sales paid, order fees, advertising cost and operating costs billed from start to end."""
    L = _landed(spark, tables_dir)
    # An order's sales count in the month of its creation (UTC), its fees in that of their own date.
    entry = "struct<month: date, sales: decimal(18,2), fees: decimal(18,2)>"
    sales = F.struct(utc_month("created_at"), "buyer_paid", F.lit(0)).cast(entry)
    fees = F.when(F.col("n_fees") > 0, F.struct(F.trunc("fee_date", "MM"), F.lit(0), "fees").cast(entry))
    orders = order_facts(L).select("store", F.inline(F.array_compact(F.array(sales, fees)))).where("month is not null")
    names = ("sales", "fees", "ad_cost", "operating_costs")
    rows = orders.unionByName(monthly_overheads(L, start, end), allowMissingColumns=True)
    return rows.groupBy("store", "month").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast(MONEY).alias(n) for n in names])


def ad_return_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, channel and day: ad cost and revenue beside the day's order sales, with return on ad spend."""
    L = _landed(spark, tables_dir)
    zero = F.lit(0).cast(MONEY)
    adsm = ad_metrics_view(L).select(
        "store",
        F.when(F.col("campaign_id").startswith("SHP_"), F.lit(2)).otherwise(F.lit(1)).alias("channel_id"),
        F.col("metric_date").alias("day"),
        F.col("cost").alias("ad_cost"),
        F.col("revenue").alias("ad_revenue"),
        zero.alias("sales"),
        F.lit(0).cast("bigint").alias("n_orders"),
    )
    orders = sales_orders_view(L).filter(F.col("created_at").isNotNull()).select(
        "store",
        "channel_id",
        utc_date("created_at").alias("day"),
        zero.alias("ad_cost"),
        zero.alias("ad_revenue"),
        F.col("buyer_paid").alias("sales"),
        F.lit(1).cast("bigint").alias("n_orders"),
    )
    agg = adsm.unionByName(orders).groupBy("store", "channel_id", "day").agg(
        F.sum("ad_cost").cast(MONEY).alias("ad_cost"),
        F.sum("ad_revenue").cast(MONEY).alias("ad_revenue"),
        F.sum("sales").cast(MONEY).alias("sales"),
        F.sum("n_orders").cast("bigint").alias("n_orders"),
    )
    return agg.withColumn(
        "roas",
        F.when(F.col("ad_cost") != 0, F.col("ad_revenue").cast("double") / F.col("ad_cost").cast("double")),
    ).withColumn("channel_id", F.col("channel_id").cast("int"))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ML order's status changes across its re-landed records, in arrival order."""
    recs = distinct_slots(_landed(spark, tables_dir).table("ml_order_records")).select(
        "store", "id", "page_seq", "position", "status", "paid_amount", "landed_at"
    )
    w = Window.partitionBy("store", "id").orderBy("page_seq", "position")
    prev = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    flagged = recs.withColumn("_keep", first | ~F.col("status").eqNullSafe(prev))
    kept = flagged.filter("_keep")
    return kept.select(
        "store",
        F.col("id").alias("order_id"),
        F.row_number().over(w).cast("int").alias("change_no"),
        "status",
        "paid_amount",
        "page_seq",
        "landed_at",
    )


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late orders first land after creation, per store, channel and creation month."""
    L = _landed(spark, tables_dir)
    ml_first = L.table("ml_order_records").groupBy("store", F.col("id").alias("order_id")).agg(
        F.min("landed_at").alias("first_landed")
    ).withColumn("channel_id", F.lit(1))
    shp_first = L.table("shopee_order_details").groupBy("store", F.col("order_sn").alias("order_id")).agg(
        F.min("landed_at").alias("first_landed")
    ).withColumn("channel_id", F.lit(2))
    first = ml_first.unionByName(shp_first)
    orders = sales_orders_view(L).filter(F.col("created_at").isNotNull())
    j = orders.join(first, ["store", "channel_id", "order_id"], "left")
    delay = F.floor(
        (F.unix_micros("first_landed") - F.unix_micros("created_at")) / F.lit(86_400_000_000)
    ).cast("int")
    return (
        j.select("store", "channel_id", utc_month("created_at").alias("month"), delay.alias("delay"))
        .groupBy("store", "channel_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(F.col("delay") > 7).alias("n_late"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
    )


def top_skus_by_month(spark: SparkSession, tables_dir: str, k: int = TOP_SKUS) -> DataFrame:
    """The ``k`` best-selling SKUs by quantity per store and month, across both channels."""
    L = _landed(spark, tables_dir)
    facts = order_facts(L).where("created_at is not null").withColumn("month", utc_month("created_at"))
    listings = prod.valid_product_skus(listings_view(L)).select(
        "store", "channel_id", "listing_id", F.col("product_sku").alias("sku")
    )
    sold = order_lines(facts, "month").join(listings, ["store", "channel_id", "listing_id"])
    per_order = sold.groupBy("store", "month", "sku", "channel_id", "order_id").agg(F.sum("quantity").alias("quantity"))
    per = per_order.groupBy("store", "month", "sku").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), F.count("*").alias("n_orders")
    )
    w = Window.partitionBy("store", "month").orderBy(F.col("quantity").desc(), F.col("sku").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("store", "month", F.col("rank").cast("int").alias("rank"), "sku", "quantity", "n_orders")


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and the number of identified buyers per store, channel and month, both exact.

    Orders are first counted per buyer, then per group; both steps reduce before their shuffle, so neither a
    dominant buyer nor a large group gathers in one task.
    """
    groups = ["store", "channel_id", "month"]
    orders = (
        sales_orders_view(_landed(spark, tables_dir))
        .filter(F.col("created_at").isNotNull())
        .select("store", "channel_id", utc_month("created_at").alias("month"),
                F.when(F.col("customer_id") != 0, F.col("customer_id")).alias("buyer"))
    )
    per_buyer = orders.groupBy(*groups, "buyer").agg(F.count(F.lit(1)).alias("n"))
    return per_buyer.groupBy(*groups).agg(
        F.sum("n").alias("n_orders"), F.count("buyer").cast("double").alias("buyers")
    )


def customer_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, amount paid, first and last order and share of the store-channel orders."""
    orders = sales_orders_view(_landed(spark, tables_dir))
    per = orders.groupBy("store", "channel_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("buyer_paid").cast(MONEY).alias("total_paid"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )
    totals = per.groupBy("store", "channel_id").agg(F.sum("n_orders").alias("_total"))
    return per.join(F.broadcast(totals), ["store", "channel_id"]).select(
        "store", "channel_id", "customer_id", "n_orders", "total_paid", "first_order", "last_order",
        (F.col("n_orders") / F.col("_total")).cast("double").alias("share"),
    )


# Paged landing tables and the column naming the landed entity.
PAGED_IDS = [
    ("ml_order_records", "id"),
    ("shopee_order_list", "order_sn"),
    ("shopee_order_details", "order_sn"),
    ("ad_metric_records", "campaign_id"),
    ("billing_charges", "period_key"),
]


def duplicate_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paged table and store: rows, distinct slots, copy rows, ids and ids landed in several slots."""
    L = _landed(spark, tables_dir)
    parts = []
    for table, id_col in PAGED_IDS:
        df = L.table(table).select("store", "page_seq", "position", F.col(id_col).alias("_id"))
        slots = df.groupBy("store", "page_seq", "position").agg(
            F.count(F.lit(1)).alias("_rows"), F.first("_id", ignorenulls=True).alias("_id")
        )
        per_store = slots.groupBy("store").agg(
            F.sum("_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_slots")
        )
        ids = slots.filter(F.col("_id").isNotNull()).groupBy("store", "_id").agg(F.count(F.lit(1)).alias("_slots"))
        id_stats = ids.groupBy("store").agg(
            F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("_slots") > 1).alias("multi_slot_ids")
        )
        parts.append(
            per_store.join(id_stats, "store", "left").select(
                F.lit(table).alias("table_name"),
                "store",
                "n_rows",
                "n_slots",
                (F.col("n_rows") - F.col("n_slots")).alias("copy_rows"),
                F.coalesce(F.col("n_ids"), F.lit(0)).cast("bigint").alias("n_ids"),
                F.coalesce(F.col("multi_slot_ids"), F.lit(0)).cast("bigint").alias("multi_slot_ids"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def parse_iso_timestamp_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ML order date text with the instant it names, or not ok when it fits no form."""
    recs = _landed(spark, tables_dir).table("ml_order_records")
    texts = (
        recs.select(F.explode(F.array("date_created", "date_last_updated")).alias("text"))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", parse_iso_timestamp("text").alias("instant")).withColumn(
        "ok", F.col("instant").isNotNull()
    )

