"""Product and cost jobs: SKU crosswalk, cost list scans, product consolidation and cost updates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import normalize_sku
from starloom.operators import products as prod
from starloom.plans.loads import apply_costs, load_products
from starloom.plans.order_jobs import listings_view
from starloom.plans.warehouse import new_warehouse
from starloom.session import ensure_utc, fresh_dir
from starloom.sources import costs as cost_src
from starloom.sources.landed import Landed

log = logging.getLogger(__name__)

DEFAULT_CUT = "2026-01-01T00:00:00Z"


def _landed(spark: SparkSession, tables_dir: str) -> Landed:
    ensure_utc(spark)
    return Landed(spark, tables_dir)


def products_view(landed: Landed) -> DataFrame:
    """The consolidated products of the landed listings."""
    return prod.consolidate_products(listings_view(landed))


def normalize_sku_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw SKU spelling in orders and cost lists, per store, with its canonical SKU and count."""
    L = _landed(spark, tables_dir)
    ml_skus = L.table("ml_order_records").select("store", F.explode("order_items.item.seller_sku").alias("raw_sku"))
    shp_skus = L.table("shopee_order_details").select("store", F.explode("item_list.item_sku").alias("raw_sku"))
    cost_skus = L.table("cost_lists").select("store", F.col("sku").alias("raw_sku"))
    raw = ml_skus.unionByName(shp_skus).unionByName(cost_skus).filter(F.col("raw_sku").isNotNull())
    return raw.groupBy("store", "raw_sku").agg(F.count(F.lit(1)).alias("n_occurrences")).select(
        "store", "raw_sku", normalize_sku("raw_sku").alias("sku"), "n_occurrences"
    )


def scan_cost_sheet(spark: SparkSession, tables_dir: str, kind: str = "sheet") -> DataFrame:
    """Valid rows of a store's cost sheet: SKUs normalised, decimal comma accepted."""
    rows = cost_src.scan_cost_sheet(_landed(spark, tables_dir).table("cost_lists"), kind)
    return rows.select("store", "row_num", "sku", "cost")


def scan_cost_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of a store's JSON cost list: SKUs normalised, point separator only."""
    return cost_src.scan_cost_json(_landed(spark, tables_dir).table("cost_lists")).select(
        "store", "row_num", "sku", "cost"
    )


def valid_cost_rows(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected cost list rows with the reason, written to a quarantine folder and returned from it."""
    rejected = cost_src.rejected_cost_rows(_landed(spark, tables_dir).table("cost_lists"))
    target = quarantine_dir or fresh_dir(spark, "quarantine-cost-rows")
    rejected.write.mode("errorifexists").parquet(target)
    schema = "row_num bigint, store string, source string, raw_sku string, raw_cost string, reason string"
    return spark.read.schema(schema).parquet(target)


def valid_product_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated listings of both channels whose normalised SKU can name a product."""
    return prod.valid_product_skus(listings_view(_landed(spark, tables_dir))).select(
        "store", "channel_id", "listing_id", "sku", "product_sku"
    )


def last_cost(spark: SparkSession, tables_dir: str, kind: str = "bulk_sheet") -> DataFrame:
    """Last valid cost per SKU within one cost list kind of each store."""
    rows = cost_src.scan_cost_kind(_landed(spark, tables_dir).table("cost_lists"), kind)
    return prod.last_cost(rows)


def merge_cost_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cost per SKU and store, the JSON list taking precedence over the sheet."""
    return prod.merge_cost_sources(_landed(spark, tables_dir).table("cost_lists"))


def consolidate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-channel product dimension: one product per normalised SKU."""
    return products_view(_landed(spark, tables_dir))


def enrich_product_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated products with the merged cost of their SKU where one exists."""
    L = _landed(spark, tables_dir)
    return prod.enrich_product_costs(products_view(L), prod.merge_cost_sources(L.table("cost_lists")))


def _priced_products(landed: Landed, costs: DataFrame) -> DataFrame:
    """Load the landed products, apply costs to them by exact SKU and return the written product table."""
    wh = new_warehouse(landed.spark, fresh_dir(landed.spark, "star"))
    load_products(wh, products_view(landed))
    updated = apply_costs(wh, costs).extra["updated_products"]
    log.warning("%d products got a new unit cost", updated)
    return wh.read("products")


def update_product_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the merged cost lists to the stored products; the number of updated products is logged."""
    L = _landed(spark, tables_dir)
    return _priced_products(L, prod.merge_cost_sources(L.table("cost_lists")))


def bulk_cost_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply each store's bulk price sheet to its stored products; the number of updated products is logged."""
    L = _landed(spark, tables_dir)
    return _priced_products(L, prod.last_cost(cost_src.scan_cost_sheet(L.table("cost_lists"), "bulk_sheet")))


def upsert_products(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Load products landed before ``cut`` (with merged costs), then upsert those landed after it."""
    ensure_utc(spark)
    whole = Landed(spark, tables_dir)
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    load_products(wh, products_view(whole.before(cut)))
    apply_costs(wh, prod.merge_cost_sources(whole.table("cost_lists")))
    load_products(wh, products_view(whole.after(cut)))
    return wh.read("products")
