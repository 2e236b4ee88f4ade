"""Order jobs over a folder of landed tables: scans, channel projections and star loads.

Every public function takes ``(spark, tables_dir)`` plus keyword parameters
and returns a DataFrame. Pure projections stay lazy; the ``*_to_star`` jobs
write and publish star tables in a fresh warehouse and return what they
wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import ml_channel as ml
from starloom.operators import shopee_channel as shp
from starloom.operators.star import ORDER_COLUMNS, last_customer, last_listing, merge_order_items, union_channels
from starloom.plans.channels import ML, SHOPEE
from starloom.plans.loads import load_channel
from starloom.plans.warehouse import new_warehouse
from starloom.session import ensure_utc, fresh_dir
from starloom.sources import orders as src
from starloom.sources.landed import Landed

log = logging.getLogger(__name__)


def _landed(spark: SparkSession, tables_dir: str) -> Landed:
    ensure_utc(spark)
    return Landed(spark, tables_dir)


# -- shared views -----------------------------------------------------------
def ml_current(landed: Landed) -> DataFrame:
    """Current ML records (last arrival per order); computed once per ``landed`` when it shares results."""
    return landed.shared_result(
        "ml_current", lambda: src.ml_current_records(landed.table("ml_order_records"))
    )


def shopee_current(landed: Landed) -> DataFrame:
    """Current listed Shopee details; computed once per ``landed`` when it shares results."""
    return landed.shared_result(
        "shopee_current",
        lambda: src.shopee_listed_current(landed.table("shopee_order_details"), landed.whole("shopee_order_list")),
    )


def ml_order_headers(landed: Landed) -> DataFrame:
    """ML sales order headers of the current records."""
    return ml.ml_orders(ml_current(landed))


def shopee_order_headers(landed: Landed) -> DataFrame:
    """Shopee sales order headers of the current listed details with their settlements."""
    return shp.shopee_orders(shp.attach_settlement(shopee_current(landed), landed.whole("shopee_escrow")))


def sales_orders_view(landed: Landed) -> DataFrame:
    """Both channels' order headers, computed (not read from a warehouse)."""
    return union_channels(ml_order_headers(landed), shopee_order_headers(landed))


def ml_merged_items(landed: Landed) -> DataFrame:
    """ML order lines merged per order and listing."""
    items = ml.ml_items(ml_current(landed)).withColumn("channel_id", F.lit(ml.CHANNEL_ID))
    return merge_order_items(items)


def shopee_merged_items(landed: Landed) -> DataFrame:
    """Shopee order lines merged per order and listing."""
    items = shp.shopee_items(shopee_current(landed)).withColumn("channel_id", F.lit(shp.CHANNEL_ID))
    return merge_order_items(items)


def merged_items_view(landed: Landed) -> DataFrame:
    """Both channels' merged order lines."""
    return ml_merged_items(landed).unionByName(shopee_merged_items(landed))


def ml_last_listings(landed: Landed) -> DataFrame:
    """ML listings, one per listing id by last arrival."""
    return last_listing(ml.ml_listings(ml_current(landed), keep_arrival=True))


def shopee_last_listings(landed: Landed) -> DataFrame:
    """Shopee listings, one per listing id by last arrival."""
    return last_listing(shp.shopee_listings(shopee_current(landed), keep_arrival=True))


def listings_view(landed: Landed) -> DataFrame:
    """Deduplicated listings of both channels, one per (store, channel_id, listing_id)."""
    return ml_last_listings(landed).unionByName(shopee_last_listings(landed))


def ml_fees_view(landed: Landed) -> DataFrame:
    """The ML fee ledger."""
    return ml.ml_fees(ml_current(landed), landed.whole("ml_shipments"))


def shopee_fees_view(landed: Landed) -> DataFrame:
    """The Shopee fee ledger."""
    return shp.shopee_fees(shp.attach_settlement(shopee_current(landed), landed.whole("shopee_escrow")))


def fees_view(landed: Landed) -> DataFrame:
    """Both channels' fee ledgers."""
    return ml_fees_view(landed).unionByName(shopee_fees_view(landed))


# -- ML ---------------------------------------------------------------------
def scan_ml_orders(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Current ML orders (last arrival per order), optionally within a creation range."""
    return src.scan_ml_orders(_landed(spark, tables_dir).table("ml_order_records"), date_from, date_to)


def enrich_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current ML order with the cost of its latest successful shipment lookup."""
    L = _landed(spark, tables_dir)
    return ml.enrich_shipping(ml_current(L), L.whole("ml_shipments"))


def ml_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer row per current ML order."""
    return ml.ml_customers(ml_current(_landed(spark, tables_dir))).drop("page_seq", "position")


def ml_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ML order lines, one per item element, before merging repeated listings."""
    return ml.ml_items(ml_current(_landed(spark, tables_dir)))


def ml_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing row per ML order line, cut to column widths."""
    return ml.ml_listings(ml_current(_landed(spark, tables_dir)))


def ml_fee_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current ML order: commission, declared shipping and other fee types."""
    return ml.ml_fee_totals(ml_current(_landed(spark, tables_dir)))


def ml_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ML fee ledger with freight resolved against shipment lookups."""
    return ml_fees_view(_landed(spark, tables_dir))


def last_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ML buyers reduced to one customer per id, last-arriving order's nickname."""
    return last_customer(ml.ml_customers(ml_current(_landed(spark, tables_dir))))


def last_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ML lines reduced to one listing per id, last-arriving line's attributes."""
    return ml_last_listings(_landed(spark, tables_dir))


def _star_load(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    L = _landed(spark, tables_dir)
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    load_channel(wh, spec, L)
    return wh.read("sales_orders").filter(F.col("channel_id") == spec.channel_id)


def ml_orders_to_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ML orders into a fresh warehouse's five order tables; returns the orders table."""
    return _star_load(spark, tables_dir, ML).select(
        "store", "order_id", "customer_id", "channel_id", "created_at", "status", "goods_amount", "buyer_paid",
        "origin",
    )


# -- Shopee -----------------------------------------------------------------
def scan_shopee_orders(spark: SparkSession, tables_dir: str, time_from=None, time_to=None) -> DataFrame:
    """Current Shopee orders of good detail pages, optionally within a creation range."""
    return src.scan_shopee_orders(_landed(spark, tables_dir).table("shopee_order_details"), time_from, time_to)


def shopee_listed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current details whose id a list page of the same store named, with how often."""
    L = _landed(spark, tables_dir)
    return src.shopee_listed_orders(L.table("shopee_order_details"), L.whole("shopee_order_list"))


def shopee_listing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed Shopee ids with no usable detail record."""
    L = _landed(spark, tables_dir)
    return src.shopee_listing_gaps(L.whole("shopee_order_list"), L.table("shopee_order_details"))


def enrich_escrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed current Shopee order with its latest good settlement, if any."""
    L = _landed(spark, tables_dir)
    return shp.enrich_escrow(shopee_current(L), L.whole("shopee_escrow"))


def shopee_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer row per current listed Shopee order."""
    return shp.shopee_customers(shopee_current(_landed(spark, tables_dir))).drop("page_seq", "position")


def shopee_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopee order lines, one per item element, before merging repeated listings."""
    return shp.shopee_items(shopee_current(_landed(spark, tables_dir)))


def shopee_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing row per Shopee order line, cut to column widths."""
    return shp.shopee_listings(shopee_current(_landed(spark, tables_dir)))


def shopee_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Shopee fee ledger: nonzero settlement income fields per order."""
    return shopee_fees_view(_landed(spark, tables_dir))


def shopee_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed Shopee order's goods value from its item list."""
    return shp.shopee_order_value(shopee_current(_landed(spark, tables_dir)))


def shopee_orders_to_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load Shopee orders into a fresh warehouse's five order tables; returns the orders table.

    Listed ids that have no usable detail are counted and logged, since the
    load keeps only listed orders with a good detail page.
    """
    L = _landed(spark, tables_dir)
    gaps = src.shopee_listing_gaps(L.whole("shopee_order_list"), L.table("shopee_order_details"))
    for r in gaps.groupBy("reason").count().collect():
        log.warning("%d listed Shopee orders without a usable detail (%s)", r["count"], r["reason"])
    return _star_load(spark, tables_dir, SHOPEE).select(
        "store", "order_id", "customer_id", "channel_id", "created_at", "status", "goods_amount", "buyer_paid",
        "origin",
    )


# -- both channels ----------------------------------------------------------
def merge_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per order and listing over both channels: summed quantity, highest price."""
    return merged_items_view(_landed(spark, tables_dir))


def union_channels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both channels' order headers stacked into one sales orders table."""
    return sales_orders_view(_landed(spark, tables_dir)).select(*ORDER_COLUMNS)
