"""Product dimension and unit costs.

Products are consolidated across channels by normalised SKU; costs come from
cost lists where the last valid row per SKU wins and the JSON list beats the
sheet. Costs are matched to products by exact, case-sensitive SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import money, normalize_sku
from starloom.operators.latest import latest_per_key
from starloom.schemas import MONEY
from starloom.sources.costs import JSON_KIND, scan_cost_json, scan_cost_sheet


def valid_product_skus(listings: DataFrame) -> DataFrame:
    """Listings whose normalised SKU can name a product: not empty and not ``nan`` in any case."""
    return listings.select(
        "store", "channel_id", "listing_id", "sku", "title", normalize_sku("sku").alias("product_sku")
    ).filter((F.col("product_sku") != "") & (F.lower("product_sku") != "nan"))


def consolidate_products(listings: DataFrame) -> DataFrame:
    """One product per (store, normalised SKU) with the greatest title as description.

    Titles compare by code point (binary), the empty string smallest. The
    aggregate is partial per input partition before its shuffle, so a SKU sold
    everywhere moves one row per partition.
    """
    valid = valid_product_skus(listings)
    return valid.groupBy("store", "product_sku").agg(
        F.max(F.coalesce(F.col("title"), F.lit(""))).alias("description")
    ).select(
        "store",
        F.col("product_sku").alias("product_id"),
        F.col("product_sku").alias("sku"),
        F.substring("description", 1, 255).alias("description"),
        F.lit(0).cast(MONEY).alias("unit_cost"),
    )


def last_cost(valid_rows: DataFrame) -> DataFrame:
    """Per (store, sku), the cost of the valid row with the greatest row number."""
    return latest_per_key(valid_rows, ["store", "sku"], ["row_num"]).select("store", "sku", "cost", "row_num")


def merge_cost_sources(cost_lists: DataFrame) -> DataFrame:
    """One cost per (store, sku): the latest valid JSON row when there is one, else the latest sheet row."""
    sheet = scan_cost_sheet(cost_lists, "sheet").withColumn("winning_source", F.lit("sheet"))
    js = scan_cost_json(cost_lists).withColumn("winning_source", F.lit(JSON_KIND))
    both = sheet.unionByName(js).withColumn("_rank", (F.col("winning_source") == JSON_KIND).cast("int"))
    return latest_per_key(both, ["store", "sku"], ["_rank", "row_num"]).select(
        "store", "sku", "cost", "winning_source"
    )


def enrich_product_costs(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Each product with the cost of its exact SKU (rounded to cents) where one exists, else its own."""
    c = costs.select("store", "sku", F.col("cost").alias("_cost"))
    return products.join(c, ["store", "sku"], "left").select(
        "store",
        "product_id",
        "sku",
        "description",
        F.when(F.col("_cost").isNotNull(), money("_cost")).otherwise(F.col("unit_cost")).alias("unit_cost"),
        F.col("_cost").isNotNull().alias("matched"),
    )
