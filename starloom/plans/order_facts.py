"""What reports need of each order, side by side on one row, so that they read the landed orders once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import iso_date_prefix, utc_date
from starloom.operators import ml_channel as ml
from starloom.operators import shopee_channel as shp
from starloom.operators.star import line_array
from starloom.plans.channels import ML, SHOPEE
from starloom.plans.order_jobs import ml_current, shopee_current
from starloom.schemas import MONEY
from starloom.sources.landed import Landed

LINE = f"struct<listing_id: string, quantity: bigint, unit_price: {MONEY}, revenue: {MONEY}>"
# Header columns of both channels; none of them is named like a landed one.
HEADER = ["channel_id", "customer_id", "created_at", "buyer_paid"]


def merged_lines(lines: str) -> Column:
    """One line per listing of an order: summed quantity, highest price and summed revenue.

    An order has few lines, so they are merged within its row; this needs no shuffle.
    """

    def merged(listing: Column) -> Column:
        none = F.struct(listing, F.lit(0).cast("bigint"), F.lit(None).cast(MONEY), F.lit(0).cast(MONEY)).cast(LINE)

        def add(total: Column, line: Column) -> Column:
            return F.struct(
                listing,
                total["quantity"] + line["quantity"],
                F.greatest(total["unit_price"], line["unit_price"]),
                (total["revenue"] + line["quantity"] * line["unit_price"]).cast(MONEY),
            ).cast(LINE)

        return F.aggregate(F.filter(lines, lambda line: line["listing_id"] == listing), none, add)

    return F.transform(F.array_distinct(F.col(f"{lines}.listing_id")), merged)


def facts(orders: DataFrame, fee_date: Column) -> DataFrame:
    """The columns of ``order_facts``, from rows with an order's header, ``fees`` and unmerged ``lines``."""
    zero = F.lit(0).cast(MONEY)
    total = F.aggregate("fees", zero, lambda sum_, fee: (sum_ + fee["amount"]).cast(MONEY))
    return orders.select(
        "store", "order_id", *HEADER, fee_date.alias("fee_date"), total.alias("fees"),
        F.size("fees").alias("n_fees"), F.col("fees").alias("fee_list"), merged_lines("lines").alias("lines"),
    )


def order_facts(L: Landed) -> DataFrame:
    """One row per current order of both channels, with its fees and merged lines.

    Columns: the header, ``fee_date``, ``fees`` (their sum), ``n_fees``, ``fee_list`` (category and amount) and ``lines``.
    """
    header = ml.order_values()
    orders = ML.prepare(L).select(
        "*", *[header[c].alias(c) for c in HEADER], line_array(F.col("order_items"), ml.line_values).alias("lines")
    )
    header = shp.order_values()
    details = SHOPEE.prepare(L).select(
        "store", F.col("order_sn").alias("order_id"), *[header[c].alias(c) for c in HEADER],
        shp.fee_array().alias("fees"), line_array(F.col("item_list"), shp.line_values).alias("lines"),
    )
    return facts(ml.with_fees(orders, "lines", *HEADER), iso_date_prefix("date_created")).unionByName(
        facts(details, utc_date("created_at"))
    )


def sold_lines(L: Landed) -> DataFrame:
    """Every line of the current orders of both channels, before merging: ``created_at``, listing, quantity and price.

    Neither fees nor settlements are read.
    """
    ml_lines = ml_current(L).select(
        "store", F.lit(ML.channel_id).alias("channel_id"), F.col("id").alias("order_id"),
        ml.order_values()["created_at"].alias("created_at"), F.explode(line_array(F.col("order_items"), ml.line_values)).alias("line"),
    )
    shopee_lines = shopee_current(L).select(
        "store", F.lit(SHOPEE.channel_id).alias("channel_id"), F.col("order_sn").alias("order_id"),
        shp.order_values()["created_at"].alias("created_at"), F.explode(line_array(F.col("item_list"), shp.line_values)).alias("line"),
    )
    return ml_lines.unionByName(shopee_lines).select("store", "channel_id", "order_id", "created_at", "line.*")
