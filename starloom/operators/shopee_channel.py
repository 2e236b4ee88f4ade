"""Shopee (channel 2): current listed order details to the five star projections.

Inputs are current listed details (``sources.orders.shopee_listed_current``)
and, for payment and fees, the current settlement of each order joined by
``attach_settlement``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    epoch_to_utc,
    first_truthy,
    id_to_long,
    money,
    parse_decimal,
    strip_space,
    truncate_text,
    utc_date,
)
from starloom.operators.star import fee_rows, kept_month, line_array, merged_within
from starloom.schemas import MONEY_IN
from starloom.sources.orders import current_settlements

CHANNEL_ID = 2
ORIGIN = "SHOPEE"
UNKNOWN_BUYER = "CLIENTE NÃO INFORMADO"

# Settlement income fields and the fee category each one becomes, in ledger order.
INCOME_FEES = [
    ("commission_fee", "COMISSAO"),
    ("seller_transaction_fee", "TAXA_TRANSACAO"),
    ("service_fee", "TAXA_SERVICO"),
    ("actual_shipping_fee", "FRETE"),
    ("fbs_fee", "CUSTO_FULL"),
    ("order_ams_commission_fee", "AFILIADOS"),
]
INCOME_FIELDS = [f for f, _ in INCOME_FEES] + ["buyer_total_amount"]


def attach_settlement(current: DataFrame, escrow: DataFrame) -> DataFrame:
    """Left join each current order to its latest good settlement (``matched`` tells)."""
    s = current_settlements(escrow).select(
        "store",
        "order_sn",
        *[F.col(f"order_income.{f}").alias(f) for f in INCOME_FIELDS],
        F.col("buyer_payment_info.buyer_total_amount").alias("buyer_payment_total"),
        F.lit(True).alias("matched"),
    )
    return current.join(s, ["store", "order_sn"], "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False))
    )


def enrich_escrow(current: DataFrame, escrow: DataFrame) -> DataFrame:
    """Each current order with the income fields of its settlement, null when it has none."""
    return attach_settlement(current.select("store", "order_sn"), escrow).select(
        "store", "order_sn", *INCOME_FIELDS, "buyer_payment_total", "matched"
    )


def _quantity(x):
    return first_truthy(x["model_quantity_purchased"], default=F.lit(1)).cast("int")


def _price(x):
    return F.coalesce(x["model_discounted_price"], F.lit(0))


def goods_value(item_list) -> F.Column:
    """Exact sum of quantity (1 when null or 0) times price (0 when null); 0 for no items."""
    zero = F.lit(0).cast("decimal(28,4)")
    return F.aggregate(
        F.coalesce(item_list, F.array()),
        zero,
        lambda acc, x: (acc + _quantity(x) * _price(x)).cast("decimal(28,4)"),
    )


def shopee_order_value(current: DataFrame) -> DataFrame:
    """Each current order's goods value from its item list, with the number of lines."""
    return current.select(
        "store",
        "order_sn",
        money(goods_value(F.col("item_list"))).alias("goods_amount"),
        F.coalesce(F.array_size("item_list"), F.lit(0)).cast("int").alias("n_lines"),
    )


def order_values() -> dict:
    """The columns of an order's header, from its current details with their settlement.

    Buyer paid is the first nonzero of the payment, income and listed totals.
    """
    paid = first_truthy(
        F.col("buyer_payment_total"),
        F.col("buyer_total_amount"),
        parse_decimal(strip_space("total_amount")),
        default=F.lit(0).cast(MONEY_IN),
    )
    return {
        "store": F.col("store"),
        "order_id": F.col("order_sn"),
        "customer_id": id_to_long("buyer_user_id"),
        "channel_id": F.lit(CHANNEL_ID),
        "created_at": epoch_to_utc("create_time"),
        "status": F.col("order_status"),
        "goods_amount": money(goods_value(F.col("item_list"))),
        "buyer_paid": money(paid),
        "origin": F.lit(ORIGIN),
    }


def shopee_orders(current_with_settlement: DataFrame) -> DataFrame:
    """Sales order headers."""
    return current_with_settlement.select(*[value.alias(name) for name, value in order_values().items()])


def shopee_customers(current: DataFrame) -> DataFrame:
    """One customer row per current order from its buyer fields, with defaults and width."""
    nick = F.col("buyer_username")
    return current.select(
        "store",
        F.col("order_sn").alias("order_id"),
        id_to_long("buyer_user_id").alias("customer_id"),
        F.substring(F.when(nick.isNull() | (nick == ""), F.lit(UNKNOWN_BUYER)).otherwise(nick), 1, 100).alias(
            "nickname"
        ),
        F.lit("").alias("full_name"),
        "page_seq",
        "position",
    )


def _lines(current: DataFrame) -> DataFrame:
    return current.select(
        "store", F.col("order_sn").alias("order_id"), "page_seq", "position",
        *kept_month(current), F.posexplode("item_list").alias("line_pos", "line"),
    )


def line_values(line) -> dict:
    """Listing, quantity and price of an item element; quantity 0 or null counts 1, price null counts 0."""
    return {
        "listing_id": F.coalesce(line["item_id"], F.lit("")),
        "quantity": _quantity(line),
        "unit_price": money(_price(line)),
    }


def shopee_items(current: DataFrame) -> DataFrame:
    """One order line per item element."""
    return _lines(current).select(
        "store",
        "order_id",
        F.col("line_pos").cast("int").alias("line_pos"),
        *[value.alias(name) for name, value in line_values(F.col("line")).items()],
        *kept_month(current),
    )


def shopee_listings(current: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One listing row per order line, SKU and title cut to the column widths."""
    out = _lines(current).select(
        "store",
        "order_id",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.coalesce(F.col("line.item_id"), F.lit("")).alias("listing_id"),
        F.lit(CHANNEL_ID).alias("channel_id"),
        truncate_text("line.item_sku", 100).alias("sku"),
        truncate_text("line.item_name", 255).alias("title"),
        F.lit("").alias("listing_type"),
        "page_seq",
        "position",
    )
    return out if keep_arrival else out.drop("page_seq", "position")


def fee_array() -> F.Column:
    """Category and amount of a settlement's nonzero income fields; empty without a settlement."""
    every = F.array(*[F.struct(F.lit(cat).alias("category"), F.col(f).alias("amount")) for f, cat in INCOME_FEES])
    nonzero = F.filter(every, lambda fee: F.col("matched") & fee["amount"].isNotNull() & (fee["amount"] != 0))
    return F.transform(nonzero, lambda fee: F.struct(fee["category"].alias("category"), money(fee["amount"]).alias("amount")))


def shopee_fees(current_with_settlement: DataFrame) -> DataFrame:
    """Unpivot the six income fields into the fee ledger; null and zero values are dropped."""
    return shopee_fee_rows(shopee_order_fees(current_with_settlement))


def shopee_order_fees(current_with_settlement: DataFrame) -> DataFrame:
    """Current orders with their day and ``fees``: one row per order, which moves in less space than a row per fee."""
    return current_with_settlement.select(
        "store", F.col("order_sn").alias("order_id"), utc_date(epoch_to_utc("create_time")).alias("fee_date"),
        fee_array().alias("fees"), *kept_month(current_with_settlement),
    )


def shopee_fee_rows(order_fees: DataFrame) -> DataFrame:
    """The fee ledger of ``shopee_order_fees``."""
    return fee_rows(order_fees, "SHP", CHANNEL_ID)


def shopee_order_lines(current: DataFrame) -> DataFrame:
    """Current orders with their merged ``lines``."""
    lines = line_array(F.col("item_list"), line_values).alias("lines")
    return current.select("store", F.col("order_sn").alias("order_id"), lines, *kept_month(current)).withColumn(
        "lines", merged_within("lines")
    )
