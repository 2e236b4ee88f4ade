"""Order sources: landed order pages flattened to one current record per order.

A page written twice, an order listed on two pages or re-landed later all
collapse into the record with the greatest ``(page_seq, position)`` within the
store: the last arrival wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import parse_iso_timestamp
from starloom.operators.latest import latest_per_key
from starloom.sources.landed import as_instant


def ml_current_records(records: DataFrame) -> DataFrame:
    """Per (store, id), the ML order record with the greatest (page_seq, position)."""
    return latest_per_key(records, ["store", "id"], ["page_seq", "position"])


def scan_ml_orders(records: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Current ML orders, optionally those created within ``[date_from, date_to]``."""
    cur = ml_current_records(records)
    if date_from is not None or date_to is not None:
        created = parse_iso_timestamp("date_created")
        cond = created.isNotNull()
        if date_from is not None:
            cond = cond & (created >= as_instant(date_from))
        if date_to is not None:
            cond = cond & (created <= as_instant(date_to))
        cur = cur.filter(cond)
    return cur.select(
        "store",
        F.col("id").alias("order_id"),
        "page_seq",
        "position",
        "date_created",
        "status",
        "total_amount",
        "paid_amount",
        F.col("buyer.id").alias("buyer_id"),
        F.col("buyer.nickname").alias("nickname"),
        F.col("shipping.id").alias("shipping_id"),
        _count_of("order_items").alias("n_items"),
        _count_of("fee_details").alias("n_fees"),
    )


def _count_of(array_col: str) -> F.Column:
    """Elements of an array column, 0 when it is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("int")


def is_good_page(error_col: str) -> F.Column:
    """True for records of a page without an error code."""
    e = F.col(error_col)
    return e.isNull() | (e == "")


def shopee_current_details(details: DataFrame) -> DataFrame:
    """Per (store, order_sn), the good-page detail with the greatest (page_seq, position)."""
    return latest_per_key(details.filter(is_good_page("page_error")), ["store", "order_sn"], ["page_seq", "position"])


def scan_shopee_orders(details: DataFrame, time_from: int | None = None, time_to: int | None = None) -> DataFrame:
    """Current Shopee orders of good pages, optionally created within ``[time_from, time_to]`` (epoch s)."""
    cur = shopee_current_details(details)
    if time_from is not None or time_to is not None:
        cond = F.col("create_time").isNotNull()
        if time_from is not None:
            cond = cond & (F.col("create_time") >= F.lit(time_from))
        if time_to is not None:
            cond = cond & (F.col("create_time") <= F.lit(time_to))
        cur = cur.filter(cond)
    return cur.select(
        "store", "order_sn", "page_seq", "position", "create_time", "order_status", "total_amount",
        "buyer_user_id",
        _count_of("item_list").alias("n_items"),
    )


def listed_ids(order_list: DataFrame) -> DataFrame:
    """Non-empty order ids named by list pages, one row per (store, order_sn)."""
    return order_list.filter(F.col("order_sn") != "").select("store", "order_sn").distinct()


def shopee_listed_current(details: DataFrame, order_list: DataFrame) -> DataFrame:
    """Current good details whose non-empty order_sn a list page of the same store named."""
    cur = shopee_current_details(details).filter(F.col("order_sn") != "")
    return cur.join(listed_ids(order_list), ["store", "order_sn"], "left_semi")


def shopee_listed_orders(details: DataFrame, order_list: DataFrame) -> DataFrame:
    """Listed current orders with how many list slots named each."""
    cur = shopee_current_details(details).filter(F.col("order_sn") != "")
    times = (
        order_list.filter(F.col("order_sn") != "")
        .groupBy("store", "order_sn")
        .agg(F.count_distinct("page_seq", "position").alias("times_listed"))
    )
    return cur.join(times, ["store", "order_sn"], "inner").select(
        "store", "order_sn", "page_seq", "position", "times_listed"
    )


def shopee_listing_gaps(order_list: DataFrame, details: DataFrame) -> DataFrame:
    """Listed ids without a usable detail: ``failed_page`` when only failed pages carried it, else ``missing``."""
    listed = (
        order_list.filter(F.col("order_sn") != "")
        .groupBy("store", "order_sn")
        .agg(F.min("landed_at").alias("first_listed_at"))
    )
    seen = details.groupBy("store", "order_sn").agg(
        F.max(is_good_page("page_error").cast("int")).alias("any_good"),
    )
    return (
        listed.join(seen, ["store", "order_sn"], "left")
        .filter(F.col("any_good").isNull() | (F.col("any_good") == 0))
        .select(
            "store",
            "order_sn",
            F.when(F.col("any_good").isNull(), F.lit("missing")).otherwise(F.lit("failed_page")).alias("reason"),
            "first_listed_at",
        )
    )


SETTLEMENT_ORDER = [
    "commission_fee",
    "buyer_total_amount",
    "seller_transaction_fee",
    "service_fee",
    "actual_shipping_fee",
    "fbs_fee",
    "order_ams_commission_fee",
]


def current_settlements(escrow: DataFrame) -> DataFrame:
    """Per (store, order_sn), the good settlement landed last (then the greatest commission)."""
    good = escrow.filter(is_good_page("error"))
    # Ties beyond the commission are broken by the remaining amounts, greater first and nulls last,
    # so the choice never depends on file order.
    tie_breaks = [F.col(f"order_income.{f}") for f in SETTLEMENT_ORDER]
    return latest_per_key(
        good,
        ["store", "order_sn"],
        ["landed_at", *tie_breaks, F.col("buyer_payment_info.buyer_total_amount")],
    )
