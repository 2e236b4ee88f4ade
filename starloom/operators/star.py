"""Channel-independent star operators: line merging, last-arrival dimensions, unions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import fee_id
from starloom.operators.latest import latest_per_key
from starloom.schemas import MONEY, star_schema

ORDER_COLUMNS = [
    "store", "order_id", "channel_id", "customer_id", "created_at", "status", "goods_amount", "buyer_paid", "origin",
]


def kept_month(orders: DataFrame) -> list[str]:
    """The column ``month`` where prepared orders have it: their lines and fees carry it along to the month's part."""
    return [c for c in ("month",) if c in orders.columns]


def merge_order_items(lines: DataFrame) -> DataFrame:
    """One line per (store, channel_id, order_id, listing_id): summed quantity, highest price.

    Lines of an order all come from one current record, so the rows sharing a
    key are few; the aggregate reduces them map-side before its shuffle.
    """
    return lines.groupBy("store", "channel_id", "order_id", "listing_id", *kept_month(lines)).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.max("unit_price").cast(MONEY).alias("unit_price"),
    )


def fee_rows(order_fees: DataFrame, prefix: str, channel_id: int) -> DataFrame:
    """The fee ledger of orders with their ``fee_date`` and ``fees`` (array of category and amount)."""
    rows = order_fees.select("store", "order_id", "fee_date", *kept_month(order_fees), F.inline("fees"))
    return rows.select(
        "store", fee_id(prefix, "order_id", "category").alias("fee_id"), "order_id", F.lit(channel_id).alias("channel_id"),
        "fee_date", "category", "amount", *kept_month(order_fees),
    )


def line_rows(order_lines: DataFrame) -> DataFrame:
    """One row per line of orders with their merged ``lines``."""
    return order_lines.select("store", "order_id", F.inline("lines"), *kept_month(order_lines))


def line_array(elements: Column, values: Callable[[Column], dict[str, Column]]) -> Column:
    """An order's item elements as lines: listing, quantity and price."""
    return F.transform(elements, lambda e: F.struct(*[value.alias(name) for name, value in values(e).items()]))


def merged_within(lines: str) -> Column:
    """The lines of an order's own array merged as by ``merge_order_items``, without a shuffle: an order has few lines."""

    def merged(listing: Column) -> Column:
        own = F.filter(lines, lambda line: line["listing_id"] == listing)
        quantity = F.aggregate(own, F.lit(0).cast("bigint"), lambda total, line: total + line["quantity"])
        price = F.array_max(F.transform(own, lambda line: line["unit_price"]))
        return F.struct(listing.alias("listing_id"), quantity.alias("quantity"), price.cast(MONEY).alias("unit_price"))

    return F.transform(F.array_distinct(F.col(f"{lines}.listing_id")), merged)


def last_listing(listings_with_arrival: DataFrame) -> DataFrame:
    """One listing per (store, listing_id): the line that arrived last (record slot, then array index)."""
    return latest_per_key(
        listings_with_arrival, ["store", "listing_id"], ["page_seq", "position", "line_pos"]
    ).select("store", "listing_id", "channel_id", "sku", "title", "listing_type")


LISTING_KEYS = ["store", "listing_id"]


def last_listings(stored: DataFrame | None, batches: list[DataFrame]) -> DataFrame:
    """Per (store, listing_id): its row in ``stored``, and in ``batch_0``, ``batch_1`` ... the line that arrived last in each batch.

    Each batch is a ``listings_with_arrival``; what is missing is null. One shuffle does it all, and both the next
    listings (``merged_listings``) and those of the batches alone (``batch_listings``) follow from it without another.
    """
    arrival, values = ["page_seq", "position", "line_pos"], ["channel_id", "sku", "title", "listing_type"]
    versions = {f"batch_{i}": batch for i, batch in enumerate(batches)}
    if stored is not None:
        none = {name: F.lit(None).cast("bigint") for name in arrival}
        versions = {"stored": stored.withColumns(none), **versions}
    line = F.struct(*[F.col(name).cast("bigint").alias(name) for name in arrival], *values).alias("line")
    rows = union_all([found.select(*LISTING_KEYS, F.lit(name).alias("version"), line) for name, found in versions.items()])
    last = rows.groupBy(*LISTING_KEYS).agg(*[F.max(F.when(F.col("version") == name, F.col("line"))).alias(name) for name in versions])
    return last.withColumns({name: F.col(name).dropFields(*arrival) for name in versions})


def merged_listings(versions: DataFrame) -> DataFrame:
    """Stored listings with the batches of ``last_listings`` upserted in turn: the first channel stays, all else is the last one's."""
    names = [c for c in versions.columns if c not in LISTING_KEYS]
    first, last = F.coalesce(*names), F.coalesce(*reversed(names))
    return versions.select(
        *LISTING_KEYS, first["channel_id"].alias("channel_id"), *[last[c].alias(c) for c in ("sku", "title", "listing_type")]
    )


def batch_listings(versions: DataFrame) -> DataFrame:
    """The last listings of each batch of ``last_listings``, without what was stored."""
    batches = F.array(*[c for c in versions.columns if c not in (*LISTING_KEYS, "stored")])
    return versions.select(*LISTING_KEYS, F.explode(batches).alias("line")).where("line is not null").select(*LISTING_KEYS, "line.*")


def last_customers(stored: DataFrame | None, batches: list[DataFrame]) -> DataFrame:
    """``stored`` customers with batches upserted in turn, each a ``customers_with_arrival``.

    A later row replaces all of an earlier one but its key, so the last row is the result and one shuffle does it all.
    """
    columns = ["store", "customer_id", "nickname", "full_name"]
    rows = [batch.select(*columns, F.lit(i).alias("batch"), "page_seq", "position") for i, batch in enumerate(batches)]
    if stored is not None:
        none = [F.lit(None).cast(kind).alias(name) for name, kind in (("page_seq", "bigint"), ("position", "int"))]
        rows.append(stored.select(*columns, F.lit(-1).alias("batch"), *none))
    return latest_per_key(union_all(rows), ["store", "customer_id"], ["batch", "page_seq", "position"]).select(*columns)


def last_customer(customers_with_arrival: DataFrame) -> DataFrame:
    """One customer per (store, customer_id): the nickname of the order that arrived last.

    All unknown buyers share id 0, and one buyer may place a large share of
    the orders; the ranked filter is cut per partition before the shuffle.
    """
    return latest_per_key(customers_with_arrival, ["store", "customer_id"], ["page_seq", "position"]).select(
        "store", "customer_id", "nickname", "full_name"
    )


def union_all(frames: list[DataFrame], schema_name: str | None = None) -> DataFrame:
    """Union by column name, tolerating an empty list when a schema is named."""
    if not frames:
        if schema_name is None:
            raise ValueError("nothing to union")
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], star_schema(schema_name))
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_channels(*orders: DataFrame) -> DataFrame:
    """Both channels' order headers in one table; nothing is deduplicated across channels."""
    return union_all([o.select(*ORDER_COLUMNS) for o in orders], "sales_orders")
