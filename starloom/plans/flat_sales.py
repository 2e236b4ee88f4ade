"""The star tables as one flat sales table in CSV files, one row per order line, for dashboards that load files.

Layout under the export's folder::

    export=<name>/folder=<store>/part-*.csv    each store's files, with a header line
    finished/number=<number>/part-*.parquet    one entry per complete export, with its name

Readers take the highest finished number, so they never see half an export; the one before it stays until its owner
removes it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import ml_channel as ml
from starloom.operators import shopee_channel as shp
from starloom.operators.star import last_customer
from starloom.plans.channels import CHANNELS
from starloom.plans.order_jobs import merged_items_view, ml_current, sales_orders_view, shopee_current
from starloom.plans.report_jobs import listing_costs
from starloom.schemas import MONEY
from starloom.session import ensure_utc, fresh_dir
from starloom.sources.landed import Landed

SALES_DDL = (
    "store string, channel_name string, order_id string, created_at timestamp, status string, customer_id bigint, "
    "nickname string, listing_id string, sku string, title string, product_id string, quantity bigint, "
    f"unit_price {MONEY}, unit_cost {MONEY}"
)
# Quotes are doubled, as spreadsheets do, and nothing is trimmed, so that every text comes back as it was.
CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# A file with line breaks inside texts is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000


def flat_sales(L: Landed) -> DataFrame:
    """Every merged order line with its order, buyer, channel, listing and product."""
    order, listing, buyer = (["store", "channel_id", key] for key in ("order_id", "listing_id", "customer_id"))
    orders = sales_orders_view(L).select(*order, "created_at", "status", "customer_id")
    customers = [
        last_customer(rows).select("store", F.lit(channel).alias("channel_id"), "customer_id", "nickname")
        for channel, rows in (
            (ml.CHANNEL_ID, ml.ml_customers(ml_current(L))),
            (shp.CHANNEL_ID, shp.shopee_customers(shopee_current(L))),
        )
    ]
    names = F.create_map(*[F.lit(value) for spec in CHANNELS for value in (spec.channel_id, spec.name)])
    # Only listings with a usable SKU have a cost, and with it a product.
    product = F.when(F.col("unit_cost").isNotNull(), F.col("product_sku"))
    rows = (
        merged_items_view(L)
        .join(orders, order)
        .join(customers[0].unionByName(customers[1]), buyer, "left")
        .join(listing_costs(L, "sku", "title"), listing, "left")
        .withColumns({"channel_name": names[F.col("channel_id")], "product_id": product})
    )
    return rows.selectExpr(*[column.split()[0] for column in SALES_DDL.split(", ")])


def newest_export(spark: SparkSession, folder: str) -> tuple[int, str]:
    """Number and name of the newest complete export in a folder; number 0 where there is none."""
    try:
        finished = spark.read.schema("name string, number int").parquet(f"{folder}/finished")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return 0, ""
    return max((r["number"], r["name"]) for r in finished.collect())  # one row per export


def export_sales(rows: DataFrame, folder: str) -> int:
    """Write flat sales as the folder's newest export, which replaces the earlier one for its readers."""
    spark = rows.sparkSession
    number, name = newest_export(spark, folder)[0] + 1, uuid.uuid4().hex[:12]
    (
        rows.withColumn("folder", F.col("store"))
        .hint("rebalance", F.col("folder"))
        .write.options(**CSV, maxRecordsPerFile=ROWS_PER_FILE)
        .partitionBy("folder")
        .csv(f"{folder}/export={name}")
    )
    spark.range(1).select(F.lit(name).alias("name")).write.parquet(f"{folder}/finished/number={number}")
    return number


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The newest export of a folder."""
    # An unquoted empty field is null and a quoted one an empty text. Spark compares both with ``nullValue``, so that is
    # a new random word, which no text holds.
    options = {**CSV, "multiLine": "true", "nullValue": uuid.uuid4().hex, "recursiveFileLookup": "true"}
    return spark.read.schema(SALES_DDL).options(**options).csv(f"{folder}/export={newest_export(spark, folder)[1]}")


def bi_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the flat sales of the landed tables to a new folder; returns the rows read back from its files."""
    ensure_utc(spark)
    folder = fresh_dir(spark, "sales-export")
    export_sales(flat_sales(Landed(spark, tables_dir)), folder)
    return read_sales(spark, folder)
