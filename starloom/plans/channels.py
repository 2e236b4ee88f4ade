"""Marketplace channels as specs of five projections, and the order load they share.

A channel is ``ChannelSpec``: how to prepare its current orders from the
landed tables (deduplication, joins to lookups) and five projections of the
prepared rows into customers, listings, order headers, order lines and the fee
ledger. ``orders_to_star`` applies a spec and reduces the projections to star
rows. Adding a marketplace means writing one spec; the rest of the pipeline
(loads, upserts, audits, reports) is shared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starloom.functions import epoch_to_utc, parse_iso_timestamp
from starloom.operators import ml_channel as ml
from starloom.operators import shopee_channel as shp
from starloom.operators.star import last_customer, last_listing, line_rows, merge_order_items
from starloom.sources.landed import Landed
from starloom.sources.orders import ml_current_records, shopee_listed_current

Projection = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ByOrder:
    """A projection to lines or fees in two steps: ``gather`` puts those of an order in its row, ``rows`` unfolds them.

    Loads deal out the orders by month between the two, since one row per order takes less space than one per line or fee.
    """

    gather: Projection
    rows: Projection

    def __call__(self, prepared: DataFrame) -> DataFrame:
        return self.rows(self.gather(prepared))


@dataclass(frozen=True)
class ChannelSpec:
    """One marketplace: an id, a name and the projections of its prepared orders.

    ``customers`` and ``listings`` must keep ``page_seq``/``position`` (and
    ``line_pos`` for listings) so the last arrival can be chosen; ``items``
    yields ``order_id, listing_id, quantity, unit_price``; ``orders`` and
    ``fees`` yield star rows. ``created`` gives a prepared order's creation
    time, as in its header; loads of a period need it. With it, prepared orders
    have a ``month``; items and fees that keep it need no join to their orders.
    ``items`` and ``fees`` may be ``ByOrder``; its lines must be merged already.
    ``records`` names the landed table of the orders where ``created`` can be
    read from it too; loads of a period then move less. ``unnamed`` takes from
    those records what only listings and order lines need.
    """

    channel_id: int
    name: str
    prepare: Callable[[Landed], DataFrame]
    customers: Projection
    listings: Projection
    orders: Projection
    items: Projection
    fees: Projection
    created: Callable[[], Column] | None = None
    records: str | None = None
    unnamed: Projection | None = None


@dataclass
class StarBundle:
    """The five order tables of one channel load."""

    customers: DataFrame
    listings: DataFrame
    sales_orders: DataFrame
    order_items: DataFrame
    order_fees: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "listings": self.listings,
            "sales_orders": self.sales_orders,
            "order_items": self.order_items,
            "order_fees": self.order_fees,
        }


# Whole records are dealt out by order before the last ones are chosen: a sort of whole input files would not fit in memory.
# Columns that no star table needs are dropped at the end, so that they are not read, moved or written with the orders.
def _ml_prepare(landed: Landed) -> DataFrame:
    cur = ml_current_records(landed.table("ml_order_records").repartition("store", "id"))
    cur = cur.drop("landed_at", "date_last_updated").withColumn("shipping_id", F.col("shipping.id"))
    return ml.attach_shipment_cost(cur, landed.whole("ml_shipments")).drop("shipping", "shipping_id")


def _shopee_prepare(landed: Landed) -> DataFrame:
    details = landed.table("shopee_order_details").repartition("store", "order_sn")
    cur = shopee_listed_current(details, landed.whole("shopee_order_list"))
    return shp.attach_settlement(cur, landed.whole("shopee_escrow")).drop("landed_at", "update_time", "page_error")


def _without(elements: str, *fields: str) -> Projection:
    """Records whose array ``elements`` keeps its elements, with some fields of theirs null."""

    def emptied(element: Column) -> Column:
        for name in fields:
            element = element.withField(name, F.when(F.lit(False), element[name]))
        return element

    return lambda records: records.withColumn(elements, F.transform(elements, emptied))


ML = ChannelSpec(
    channel_id=ml.CHANNEL_ID,
    name="Mercado Livre",
    prepare=_ml_prepare,
    customers=ml.ml_customers,
    listings=lambda p: ml.ml_listings(p, keep_arrival=True),
    orders=ml.ml_orders,
    items=ByOrder(ml.ml_order_lines, line_rows),
    fees=ByOrder(ml.ml_order_fees, ml.ml_fee_rows),
    created=lambda: parse_iso_timestamp("date_created"),
    records="ml_order_records",
    unnamed=_without("order_items", "item"),
)

SHOPEE = ChannelSpec(
    channel_id=shp.CHANNEL_ID,
    name="Shopee",
    prepare=_shopee_prepare,
    customers=shp.shopee_customers,
    listings=lambda p: shp.shopee_listings(p, keep_arrival=True),
    orders=shp.shopee_orders,
    items=ByOrder(shp.shopee_order_lines, line_rows),
    fees=ByOrder(shp.shopee_order_fees, shp.shopee_fee_rows),
    created=lambda: epoch_to_utc("create_time"),
    records="shopee_order_details",
    unnamed=_without("item_list", "item_id", "item_sku", "item_name"),
)

CHANNELS = [ML, SHOPEE]


def created_within(spec: ChannelSpec, start: Column | None, end: Column | None) -> ChannelSpec:
    """The channel limited to orders created from ``start`` to ``end`` (inclusive, either may be open or null).

    ``start`` may depend on the store. Orders without a creation time are left out.
    """
    created = spec.created()
    within = created.isNotNull()
    if start is not None:
        within = within & (start.isNull() | (created >= start))
    if end is not None:
        within = within & (created <= end)

    def emptied(records: DataFrame) -> DataFrame:
        """Records of other times may be an order's last ones, so they stay, but without their lines, fees and buyers."""
        nested = [f.name for f in records.schema if isinstance(f.dataType, (ArrayType, StructType))]
        return records.withColumns({name: F.when(within, F.col(name)) for name in nested})

    def prepare(landed: Landed) -> DataFrame:
        return spec.prepare(landed.changed(spec.records, emptied) if spec.records else landed).where(within)

    return replace(spec, prepare=prepare)


def channels_table(spark, channels: list[ChannelSpec], stores: list[str]) -> DataFrame:
    """The channel dimension of some stores, filled from the specs."""
    rows = [(store, c.channel_id, c.name) for store in stores for c in channels]
    return spark.createDataFrame(rows, "store string, channel_id int, channel_name string")


def orders_to_star(spec: ChannelSpec, prepared: DataFrame) -> StarBundle:
    """Five star tables of one channel from its prepared current orders."""
    cid = F.lit(spec.channel_id).cast("int")
    items = spec.items(prepared).withColumn("channel_id", cid)
    return StarBundle(
        customers=last_customer(spec.customers(prepared)),
        listings=last_listing(spec.listings(prepared).withColumn("channel_id", cid)),
        sales_orders=spec.orders(prepared).withColumn("channel_id", cid),
        order_items=items if isinstance(spec.items, ByOrder) else merge_order_items(items),
        order_fees=spec.fees(prepared).withColumn("channel_id", cid),
    )


def dealt_out(spec: ChannelSpec, table: str, prepared: DataFrame, placed: Projection) -> DataFrame:
    """A channel's lines or fees, dealt out by store and month for their write; ``placed`` gives them their ``month``."""
    projection, cid = {"order_items": spec.items, "order_fees": spec.fees}[table], F.lit(spec.channel_id).cast("int")
    if not isinstance(projection, ByOrder):
        return by_month(placed(orders_to_star(spec, prepared).as_dict()[table]))
    orders = projection.gather(prepared).withColumn("channel_id", cid)
    return projection.rows(by_month(placed(orders))).withColumn("channel_id", cid)


def by_month(rows: DataFrame) -> DataFrame:
    """Rows dealt out by store and month: few files for small months, and several tasks for a large one."""
    return rows.hint("rebalance", F.col("store"), F.col("month"))
