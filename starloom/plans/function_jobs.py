"""Jobs that apply the scalar rules to every landed value they govern, for inspection.

Each shows, over the whole landed tables, what one rule does to the data:
which texts get cut to column widths, how cost texts parse under the sheet
and JSON rules, which source supplies a Shopee order's paid amount, which
alternative key supplies each ad measure, how epoch seconds and ISO texts
become instants and dates, and the text ids of the fee ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import (
    cursor_text,
    epoch_to_utc,
    iso_date_prefix,
    map_first_present,
    parse_cost_comma,
    parse_cost_point,
    parse_decimal,
    parse_iso_timestamp,
    strip_space,
    truncate_text,
    utc_date,
)
from starloom.operators import shopee_channel as shp
from starloom.operators.ads import ML_KEYS, SHOPEE_KEYS
from starloom.operators.latest import distinct_slots
from starloom.plans.order_jobs import (
    fees_view,
    ml_order_headers,
    shopee_current,
    shopee_order_headers,
)
from starloom.session import ensure_utc
from starloom.sources.landed import Landed

# Text fields of the landed orders and the width of the star column each one fills.
WIDTH_FIELDS = [
    ("ml_order_records", "buyer.nickname", "nickname", 100, False),
    ("ml_order_records", "order_items.item.title", "title", 255, True),
    ("ml_order_records", "order_items.item.seller_sku", "sku", 100, True),
    ("ml_order_records", "order_items.item.listing_type_id", "listing_type", 50, True),
    ("shopee_order_details", "buyer_username", "nickname", 100, False),
    ("shopee_order_details", "item_list.item_name", "title", 255, True),
    ("shopee_order_details", "item_list.item_sku", "sku", 100, True),
]


def _landed(spark: SparkSession, tables_dir: str) -> Landed:
    ensure_utc(spark)
    return Landed(spark, tables_dir)


def ml_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ML sales order headers of the current records, computed without loading."""
    return ml_order_headers(_landed(spark, tables_dir))


def shopee_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopee sales order headers of the current listed details, computed without loading."""
    return shopee_order_headers(_landed(spark, tables_dir))


def truncate_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed text that fills a width-limited column, with the stored text and whether it was cut."""
    L = _landed(spark, tables_dir)
    parts = []
    for table, path, column, width, in_array in WIDTH_FIELDS:
        values = F.explode(F.col(path)) if in_array else F.col(path)
        stored = truncate_text("raw_text", width)
        if column == "nickname":
            stored = F.when(stored == "", F.lit(shp.UNKNOWN_BUYER)).otherwise(stored)
        raw = L.table(table).select("store", values.alias("raw_text")).distinct()
        parts.append(
            raw.select(
                "store",
                F.lit(table).alias("source"),
                F.lit(column).alias("column_name"),
                "raw_text",
                stored.alias("text"),
                F.coalesce(F.char_length("raw_text"), F.lit(0)).alias("n_chars"),
                (F.coalesce(F.char_length("raw_text"), F.lit(0)) > width).alias("was_cut"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def parse_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cost text per store and list kind, parsed by the sheet rule and by the JSON rule."""
    rows = _landed(spark, tables_dir).table("cost_lists").groupBy("store", "source", F.col("cost").alias("raw_cost"))
    counted = rows.agg(F.count(F.lit(1)).alias("n_rows"))
    sheet = parse_cost_comma("raw_cost")
    js = parse_cost_point("raw_cost")
    return counted.select(
        "store", "source", "raw_cost", "n_rows",
        sheet.alias("sheet_cost"),
        js.alias("json_cost"),
        F.when(F.col("source") == "json", js).otherwise(sheet).isNotNull().alias("valid"),
    )


def _nonzero(col):
    return col.isNotNull() & (col != 0)


def first_truthy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current listed Shopee order: the three paid amounts and which one is used (the first nonzero)."""
    L = _landed(spark, tables_dir)
    c = shp.attach_settlement(shopee_current(L), L.whole("shopee_escrow"))
    listed = parse_decimal(strip_space("total_amount"))
    source = (
        F.when(_nonzero(F.col("buyer_payment_total")), F.lit("payment"))
        .when(_nonzero(F.col("buyer_total_amount")), F.lit("income"))
        .when(_nonzero(listed), F.lit("listed_total"))
        .otherwise(F.lit("none"))
    )
    return c.select(
        "store", "order_sn",
        F.col("buyer_payment_total").alias("payment_total"),
        F.col("buyer_total_amount").alias("income_total"),
        listed.alias("listed_total"),
        source.alias("paid_source"),
    )


def first_present_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and measure, which alternative key supplied it in the metric records, and how often null."""
    recs = distinct_slots(_landed(spark, tables_dir).table("ad_metric_records"))
    parts = []
    for channel, keys_of in ((1, ML_KEYS), (2, SHOPEE_KEYS)):
        for measure, keys in keys_of.items():
            key_used = F.lit(None).cast("string")
            for k in reversed(keys):
                key_used = F.when(F.map_contains_key("fields", F.lit(k)), F.lit(k)).otherwise(key_used)
            value = map_first_present("fields", keys)
            parts.append(
                recs.filter(F.col("channel_id") == channel).select(
                    F.lit(channel).alias("channel_id"), F.lit(measure).alias("measure"),
                    key_used.alias("key_used"), value.isNull().alias("is_null"),
                )
            )
    return reduce(DataFrame.unionByName, parts).groupBy("channel_id", "measure", "key_used").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("is_null").alias("n_null")
    )


def epoch_to_utc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct Shopee creation time with the instant and UTC date it gives (null for 0 or null)."""
    t = _landed(spark, tables_dir).table("shopee_order_details").select("create_time").distinct()
    ts = epoch_to_utc("create_time")
    return t.select("create_time", ts.alias("created_at"), utc_date(ts).alias("utc_date"))


def iso_date_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ML creation text: its local date, its instant and the instant as cursor text."""
    t = _landed(spark, tables_dir).table("ml_order_records").select(F.col("date_created").alias("text")).distinct()
    ts = parse_iso_timestamp("text")
    return t.filter(F.col("text").isNotNull()).select(
        "text", iso_date_prefix("text").alias("local_date"), ts.alias("instant"), cursor_text(ts).alias("utc_text")
    )


def fee_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text ids of both channels' fee ledgers, one per store, channel, order and category."""
    return fees_view(_landed(spark, tables_dir)).select("store", "fee_id", "channel_id", "order_id", "category")

