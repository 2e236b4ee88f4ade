"""Mercado Livre (channel 1): current order records to the five star projections.

Every function takes current records (one per order, see
``sources.orders.ml_current_records``) and works row by row or within the
record's own arrays, so none of them shuffles; only the shipment lookup joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    dec_sum,
    first_truthy,
    id_to_long,
    iso_date_prefix,
    money,
    parse_iso_timestamp,
    truncate_text,
)
from starloom.operators.latest import latest_per_key
from starloom.operators.star import fee_rows, kept_month, line_array, merged_within
from starloom.schemas import MONEY_IN

CHANNEL_ID = 1
ORIGIN = "MERCADO LIVRE"
UNKNOWN_BUYER = "CLIENTE NÃO INFORMADO"
# Fee types that declare the freight charged to the seller (compared exactly).
DECLARED_SHIPPING_TYPES = ["shipping_fee", "shipping_cost"]


def order_values() -> dict:
    """The columns of an order's header, from its current record."""
    return {
        "store": F.col("store"),
        "order_id": F.col("id"),
        "customer_id": id_to_long(F.col("buyer.id")),
        "channel_id": F.lit(CHANNEL_ID),
        "created_at": parse_iso_timestamp("date_created"),
        "status": F.col("status"),
        "goods_amount": money(F.coalesce(F.col("total_amount"), F.lit(0))),
        "buyer_paid": money(F.coalesce(F.col("paid_amount"), F.lit(0))),
        "origin": F.lit(ORIGIN),
    }


def ml_orders(current: DataFrame) -> DataFrame:
    """Sales order headers."""
    return current.select(*[value.alias(name) for name, value in order_values().items()])


def ml_customers(current: DataFrame) -> DataFrame:
    """One customer row per current order, from its buyer block."""
    nick = F.col("buyer.nickname")
    return current.select(
        "store",
        F.col("id").alias("order_id"),
        id_to_long(F.col("buyer.id")).alias("customer_id"),
        F.substring(
            F.when(nick.isNull() | (nick == ""), F.lit(UNKNOWN_BUYER)).otherwise(nick), 1, 100
        ).alias("nickname"),
        F.lit("").alias("full_name"),
        "page_seq",
        "position",
    )


def _lines(current: DataFrame) -> DataFrame:
    return current.select(
        "store", F.col("id").alias("order_id"), "page_seq", "position",
        *kept_month(current), F.posexplode("order_items").alias("line_pos", "line"),
    )


def line_values(line) -> dict:
    """Listing, quantity and price of an item element; quantity 0 or null counts 1, price null counts 0."""
    return {
        "listing_id": F.coalesce(line["item"]["id"], F.lit("")),
        "quantity": first_truthy(line["quantity"], default=F.lit(1)).cast("int"),
        "unit_price": money(F.coalesce(line["unit_price"], F.lit(0))),
    }


def ml_items(current: DataFrame) -> DataFrame:
    """One order line per item element."""
    return _lines(current).select(
        "store",
        "order_id",
        F.col("line_pos").cast("int").alias("line_pos"),
        *[value.alias(name) for name, value in line_values(F.col("line")).items()],
        *kept_month(current),
    )


def ml_listings(current: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One listing row per order line, text cut to the column widths."""
    out = _lines(current).select(
        "store",
        "order_id",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.coalesce(F.col("line.item.id"), F.lit("")).alias("listing_id"),
        F.lit(CHANNEL_ID).alias("channel_id"),
        truncate_text("line.item.seller_sku", 100).alias("sku"),
        truncate_text("line.item.title", 255).alias("title"),
        truncate_text("line.item.listing_type_id", 50).alias("listing_type"),
        "page_seq",
        "position",
    )
    return out if keep_arrival else out.drop("page_seq", "position")


def _fee_key(f):
    t = F.upper(f["type"])
    return F.when(f["type"].isNull() | (f["type"] == ""), F.lit("OUTROS")).otherwise(t)


def _fee_totals_array(current: DataFrame, *extra: str) -> DataFrame:
    """Commission, declared shipping and per-type totals of each order, as arrays (no shuffle)."""
    fees = F.coalesce(F.col("fee_details"), F.array())
    declared = F.filter(fees, lambda f: f["type"].isin(DECLARED_SHIPPING_TYPES))
    others = F.filter(fees, lambda f: f["type"].isNull() | ~f["type"].isin(DECLARED_SHIPPING_TYPES))
    other_types = F.array_distinct(F.transform(others, _fee_key))
    per_type = F.transform(
        other_types,
        lambda t: F.struct(
            t.alias("fee_type"),
            dec_sum(F.filter(others, lambda f: _fee_key(f) == t), lambda f: f["amount"]).alias("amount"),
        ),
    )
    return current.select(
        "store",
        F.col("id").alias("order_id"),
        "date_created",
        dec_sum(F.col("order_items"), lambda x: x["sale_fee"]).alias("commission"),
        dec_sum(declared, lambda f: f["amount"]).alias("declared_shipping"),
        per_type.alias("other_fees"),
        *extra,
    )


def ml_fee_totals(current: DataFrame) -> DataFrame:
    """Per order: commission, declared shipping and each other upper-cased fee type, zeros kept."""
    t = _fee_totals_array(current)
    rows = F.concat(
        F.array(
            F.struct(F.lit("commission").alias("fee_type"), F.col("commission").alias("amount")),
            F.struct(F.lit("declared_shipping").alias("fee_type"), F.col("declared_shipping").alias("amount")),
        ),
        F.col("other_fees"),
    )
    return t.select("store", "order_id", F.inline(rows)).select(
        "store", "order_id", "fee_type", F.col("amount").cast(MONEY_IN).alias("amount")
    )


def shipment_costs(shipments: DataFrame) -> DataFrame:
    """Per (store, shipment_id): the cost of the latest successful lookup.

    The cost is ``list_cost`` when above 0, else ``base_cost``, else 0. Among
    lookups landed at the same instant the greater cost wins.
    """
    ok = shipments.filter(F.col("http_status") == 200).select(
        "store",
        "shipment_id",
        "landed_at",
        F.when(F.col("list_cost") > 0, F.col("list_cost"))
        .otherwise(F.coalesce(F.col("base_cost"), F.lit(0)))
        .cast(MONEY_IN)
        .alias("cost"),
    )
    return latest_per_key(ok, ["store", "shipment_id"], ["landed_at", "cost"]).select(
        "store", "shipment_id", "cost"
    )


def attach_shipment_cost(orders: DataFrame, shipments: DataFrame, order_col: str = "id") -> DataFrame:
    """Left join each order (one row per store and ``order_col``) to the ``cost`` of its ``shipping_id``.

    Only the ids of orders and shipments meet first; their costs then join by order, the key that current orders are
    already distributed by, so that whole orders are not shuffled once more.
    """
    ids = orders.select("store", order_col, F.col("shipping_id").alias("shipment_id"))
    costs = ids.join(shipment_costs(shipments), ["store", "shipment_id"]).select("store", order_col, "cost")
    return orders.join(costs, ["store", order_col], "left")


def enrich_shipping(current: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each current order with its actual shipment cost and whether a lookup matched."""
    orders = current.select("store", F.col("id").alias("order_id"), F.col("shipping.id").alias("shipping_id"))
    return attach_shipment_cost(orders, shipments, "order_id").select(
        "store",
        "order_id",
        "shipping_id",
        money(F.coalesce(F.col("cost"), F.lit(0))).alias("shipment_cost"),
        F.col("cost").isNotNull().alias("matched"),
    )


def ml_fees(current: DataFrame, shipments: DataFrame) -> DataFrame:
    """The long fee ledger: COMISSAO, FRETE and every other fee type, nonzero rows only.

    FRETE is the larger of the declared shipping and the shipment cost, not
    their sum. An other-type total named COMISSAO or FRETE replaces the
    computed one.
    """
    prepared = attach_shipment_cost(current.withColumn("shipping_id", F.col("shipping.id")), shipments)
    return ml_fees_prepared(prepared)


def ml_fees_prepared(prepared: DataFrame) -> DataFrame:
    """``ml_fees`` of current records that already carry their shipment ``cost``."""
    return ml_fee_rows(ml_order_fees(prepared))


def ml_order_fees(prepared: DataFrame) -> DataFrame:
    """Prepared orders with their day and ``fees``: one row per order, which moves in less space than a row per fee."""
    return with_fees(prepared, *kept_month(prepared)).select(
        "store", "order_id", iso_date_prefix("date_created").alias("fee_date"), "fees", *kept_month(prepared)
    )


def ml_fee_rows(order_fees: DataFrame) -> DataFrame:
    """The fee ledger of ``ml_order_fees``."""
    return fee_rows(order_fees, "ML", CHANNEL_ID)


def ml_order_lines(prepared: DataFrame) -> DataFrame:
    """Prepared orders with their merged ``lines``."""
    lines = line_array(F.col("order_items"), line_values).alias("lines")
    return prepared.select("store", F.col("id").alias("order_id"), lines, *kept_month(prepared)).withColumn(
        "lines", merged_within("lines")
    )


def with_fees(prepared: DataFrame, *extra: str) -> DataFrame:
    """``store``, ``order_id``, ``date_created``, ``fees`` (array of category and amount) and ``extra`` columns."""
    t = _fee_totals_array(prepared, "cost", *extra)
    ship = F.coalesce(F.col("cost"), F.lit(0)).cast(MONEY_IN)
    computed = F.array(
        F.struct(F.lit("COMISSAO").alias("fee_type"), F.col("commission").alias("amount")),
        F.struct(F.lit("FRETE").alias("fee_type"), F.greatest(F.col("declared_shipping"), ship).alias("amount")),
    )
    kept = F.filter(computed, lambda c: ~F.exists(F.col("other_fees"), lambda o: o["fee_type"] == c["fee_type"]))
    nonzero = F.filter(F.concat(kept, F.col("other_fees")), lambda f: f["amount"] != 0)
    fees = F.transform(nonzero, lambda f: F.struct(f["fee_type"].alias("category"), money(f["amount"]).alias("amount")))
    return t.select("store", "order_id", "date_created", fees.alias("fees"), *extra)
