"""Integrity audit of the star tables: key, reference, not-null and width rules.

Each rule is a count of violating rows; all rules are unioned and computed in
one Spark job. Duplicate primary keys block a publish; the other rules are
reported (null creation dates and long product ids are legitimate inputs
that the tables keep, and a day counted twice in ad metrics only warns).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONSOLIDATED_CAMPAIGN = "CONSOLIDADO"
BLOCKING_RULES = {"pk"}


def _rule(table: str, rule: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("n").cast("bigint").alias("violations"))


def _dup_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows minus distinct keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("n")
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _orphans(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is unknown; they are counted per key first, so that a frequent key joins as one row."""
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return per_key.join(known, keys, "left_anti").agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"))


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule, zeros included: ``(table_name, rule, violations)``."""
    parts = []
    orders = tables.get("sales_orders")
    customers = tables.get("customers")
    items = tables.get("order_items")
    listings = tables.get("listings")
    products = tables.get("products")
    ads = tables.get("ad_metrics")
    if orders is not None:
        parts.append(_rule("sales_orders", "pk", _dup_keys(orders, ["store", "channel_id", "order_id"])))
        if customers is not None:
            known = customers.select("store", "customer_id").filter(F.col("customer_id").isNotNull()).distinct()
            parts.append(_rule("sales_orders", "customer_fk", _orphans(orders, known, ["store", "customer_id"])))
        parts.append(_rule("sales_orders", "created_at_not_null", _count(orders.filter(F.col("created_at").isNull()))))
    if items is not None:
        if orders is not None:
            o = orders.select("store", "order_id").distinct()
            parts.append(_rule("order_items", "order_fk", _orphans(items, o, ["store", "order_id"])))
        if listings is not None:
            lst = listings.select("store", "listing_id").distinct()
            parts.append(_rule("order_items", "listing_fk", _orphans(items, lst, ["store", "listing_id"])))
    if customers is not None:
        parts.append(_rule("customers", "id_not_null", _count(customers.filter(F.col("customer_id").isNull()))))
    if products is not None:
        parts.append(_rule("products", "id_width", _count(products.filter(F.length("product_id") > 50))))
    if ads is not None:
        per_day = ads.filter(~F.col("campaign_id").startswith("SHP_")).groupBy("store", "metric_date").agg(
            F.max((F.col("campaign_id") == CONSOLIDATED_CAMPAIGN).cast("int")).alias("has_total"),
            F.max((F.col("campaign_id") != CONSOLIDATED_CAMPAIGN).cast("int")).alias("has_campaign"),
        )
        parts.append(
            _rule(
                "ad_metrics",
                "double_counted_day",
                _count(per_day.filter((F.col("has_total") == 1) & (F.col("has_campaign") == 1))),
            )
        )
    return reduce(DataFrame.unionByName, parts)


class IntegrityError(RuntimeError):
    """A publish was refused; ``counts`` holds every rule's violations."""

    def __init__(self, message: str, counts: list[dict]) -> None:
        super().__init__(message)
        self.counts = counts


def check_before_publish(tables: dict[str, DataFrame]) -> list[dict]:
    """Run the audit once; raise on blocking rules, return every rule's count."""
    rows = [r.asDict() for r in integrity_audit(tables).collect()]
    bad = [r for r in rows if r["rule"] in BLOCKING_RULES and r["violations"] > 0]
    if bad:
        raise IntegrityError(f"refusing to publish: {bad}", rows)
    return rows
