"""Loads into the star warehouse: stage new table versions in a transaction, audit, publish.

Update rules per table (the columns a reload may change):

* customers: nickname, full name
* listings: SKU, title, type (the channel is kept)
* sales orders: status, buyer paid, origin only; amount, customer and date stay
* order items and fees: every row of an order in the batch is replaced
* products: SKU and description; a stored unit cost is preserved
* ad metrics: name and the four measures are overwritten, never added
* operating costs: the amount is overwritten

Loading the same batch twice leaves every table unchanged. ``stage_*``
functions add to an open ``Txn``; ``load_*`` functions run one stage in its
own transaction and commit it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import money
from starloom.operators import products as prod
from starloom.operators.audit import check_before_publish
from starloom.operators.star import last_customers, last_listings, merged_listings
from starloom.operators.upsert import upsert, upsert_known, without_children
from starloom.plans.channels import ChannelSpec, by_month, channels_table, dealt_out, orders_to_star
from starloom.plans.warehouse import DATED_BY, WITH_ORDER, Part, Txn, Warehouse, as_parts, month_of, month_text
from starloom.schemas import STAR_DDL, STAR_KEYS
from starloom.session import written
from starloom.sources.landed import Landed

log = logging.getLogger(__name__)

UPDATABLE = {
    "customers": ["nickname", "full_name"],
    "listings": ["sku", "title", "listing_type"],
    "sales_orders": ["status", "buyer_paid", "origin"],
    "products": ["sku", "description"],
    "ad_metrics": ["campaign_name", "impressions", "clicks", "cost", "revenue"],
    "operating_costs": ["amount"],
}

# Marks a warehouse from which customers were erased.
ERASED = "customers-erased"
ORDER_AUDIT = ["sales_orders", "customers", "order_items", "listings"]


@dataclass
class LoadReport:
    seq: int = -1
    audit: list[dict] = field(default_factory=list)
    extra: dict = field(default_factory=dict)


def batch_stores(batch: DataFrame) -> list[str]:
    """Stores a batch touches (one row per store reaches the driver)."""
    return sorted(r["store"] for r in batch.select("store").distinct().collect())


def batch_parts(table: str, batch: DataFrame) -> list[Part]:
    """Parts of ``table`` that a batch touches (one row per store and month reaches the driver)."""
    return as_parts([tuple(r) for r in batch.select("store", month_of(table).alias("month")).distinct().collect()])


def upserted_rows(txn: Txn, table: str, batch: DataFrame, touched: list) -> DataFrame:
    """The next content of the ``touched`` parts (or stores) of ``table`` with ``batch`` upserted."""
    parts = as_parts(touched)
    if not set(parts) & set(txn.parts(table)):
        return batch
    return upsert(txn.read(table, parts=parts), batch, STAR_KEYS[table], UPDATABLE[table])


def _upsert_table(txn: Txn, table: str, batch: DataFrame) -> list[str]:
    """Upsert a batch into the parts it touches; returns its stores."""
    touched = batch_parts(table, batch)
    if touched:
        txn.stage(table, upserted_rows(txn, table, batch, touched), touched)
    return sorted({store for store, _ in touched})


def audited(txn: Txn, tables: list[str]) -> dict[str, DataFrame]:
    """The tables to audit, limited to what the load may have changed: its parts, and its stores' whole dimensions."""
    stores = sorted({store for s in txn.staged for store, _ in s.touched})
    orders = sorted({part for t in ("sales_orders", *WITH_ORDER) for part in txn.touched(t)})
    found = {}
    for table in tables:
        parts = orders if table in {"sales_orders", *WITH_ORDER} else txn.touched(table) if table in DATED_BY else None
        found[table] = txn.read(table, stores, parts)
    return found


def commit(txn: Txn, audit_tables: list[str]) -> LoadReport:
    """Audit what the transaction touched, then publish all its versions together."""
    report = LoadReport()
    if not txn.staged and not txn.marks:
        return report
    if set(audit_tables) - {"listings"}:  # listings have no rule of their own
        report.audit = check_before_publish(audited(txn, audit_tables))
        for r in report.audit:
            if r["violations"]:
                log.warning("audit %s.%s: %d", r["table_name"], r["rule"], r["violations"])
    report.seq = txn.publish()
    return report


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent driver-side steps (each submitting Spark jobs) at the same time."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


@dataclass
class Prepared:
    """A channel's prepared current orders, with the stores they touch."""

    spec: ChannelSpec
    rows: DataFrame
    stores: list[str]


def prepare_channel(spec: ChannelSpec, landed: Landed) -> Prepared:
    """Write a channel's prepared orders once to the shared work folder, for its five projections to read."""
    rows = spec.prepare(landed)
    if spec.created:
        rows = rows.withColumn("month", month_text(spec.created()))
    rows = written(rows, "prepared-orders")
    return Prepared(spec, rows, batch_stores(rows))


def prepare_channels(parts: list[tuple[ChannelSpec, Landed]]) -> list[Prepared]:
    """Prepare each channel's orders concurrently; channels without orders are left out."""
    done = run_concurrently({spec.name: (lambda s=spec, d=landed: prepare_channel(s, d)) for spec, landed in parts})
    return [p for p in done.values() if p.stores]


def can_load(what: str, landed: Landed, tables: Callable[[Landed], dict[str, DataFrame]]) -> bool:
    """Whether star rows can be computed from some landed tables and no key of the first table repeats."""
    try:
        found = tables(landed)
        for rows in found.values():
            rows.write.format("noop").mode("overwrite").save()
        first = next(iter(found))
        return found[first].groupBy(*STAR_KEYS[first]).count().where("count > 1").isEmpty()
    except Exception:
        log.exception("%s cannot load for %s", what, landed.stores)
        return False


def loadable(
    what: str, landed: Landed, stores: list[str], tables: Callable[[Landed], dict[str, DataFrame]]
) -> tuple[Landed, list[tuple[str, str]]]:
    """The landed tables limited to the stores that can load, and the (what, store) pairs that cannot.

    Meant for after a failure: it computes the rows of one store after another.
    """
    good = [store for store in stores if can_load(what, landed.of_stores([store]), tables)]
    return landed.of_stores(good), [(what, store) for store in stores if store not in good]


def channel_tables(spec: ChannelSpec, landed: Landed) -> dict[str, DataFrame]:
    """All star rows of a channel's orders, the order headers first."""
    found = orders_to_star(spec, prepare_channel(spec, landed).rows).as_dict()
    return {"sales_orders": found.pop("sales_orders"), **found}


def stored_already(txn: Txn, orders: DataFrame, stores: list[str]) -> DataFrame:
    """A batch's orders that are stored already: their keys, the month in which each lies, and what the batch changes.

    The usual load brings few of them, so orders, lines and fees then meet them without being shuffled.
    """
    keys, changes = STAR_KEYS["sales_orders"], UPDATABLE["sales_orders"]
    known = txn.read("sales_orders", stores, with_month=True).select(*keys, F.col("month").alias("known"))
    batch = orders.select(*[F.col(key).alias(f"batch_{key}") for key in keys], *changes)
    same = [known[key].eqNullSafe(batch[f"batch_{key}"]) for key in keys]
    return written(known.join(batch, same).select(*known.columns, *changes), "stored-orders")


def listing_versions(txn: Txn, prepared: list[Prepared]) -> DataFrame:
    """The last listings of each channel's batch next to those that its stores hold, as ``last_listings`` gives them."""
    stores = sorted({s for p in prepared for s in p.stores})
    held = txn.read("listings", stores) if set(stores) & set(txn.stores("listings")) else None
    return last_listings(held, [p.spec.listings(p.rows).withColumn("channel_id", F.lit(p.spec.channel_id)) for p in prepared])


def without_erased(txn: Txn, customers: DataFrame, orders: DataFrame, stores: list[str]) -> DataFrame:
    """A batch's customers without those whose orders are all stored under the unknown buyer, as an erasure leaves them."""
    if txn.wh.mark(ERASED) is None:
        return customers
    unknown = txn.read("sales_orders", stores).where("customer_id = 0").select(*STAR_KEYS["sales_orders"])
    own = orders.join(unknown, STAR_KEYS["sales_orders"], "left_anti").select("store", "customer_id").distinct()
    same = [customers[key].eqNullSafe(own[key]) for key in STAR_KEYS["customers"]]
    return customers.join(own, same, "left_semi")


def order_table_rows(
    txn: Txn, prepared: list[Prepared], tables: set[str] | None = None, listings: DataFrame | None = None
) -> dict[str, tuple[DataFrame, list]]:
    """The next content of the five order tables (or some of them) for the channels' batches, in channel order.

    Channel batches combine by upserting later channels into earlier ones,
    which equals loading them one after the other (customer and listing keys
    are shared across channels; order keys carry the channel). Lines and fees
    follow their order's stored month, so they need ``sales_orders`` loaded too.
    ``listings`` gives the batches' ``listing_versions`` where they were written already.
    """
    if not prepared:
        return {}
    stores = sorted({s for p in prepared for s in p.stores})
    bundles = [orders_to_star(p.spec, p.rows).as_dict() for p in prepared]
    wanted = tables or set(bundles[0])

    def stacked(table: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [b[table] for b in bundles])

    rows = {}
    if "customers" in wanted:
        orders = stacked("sales_orders")
        batches = [without_erased(txn, p.spec.customers(p.rows), orders, stores) for p in prepared]
        held = txn.read("customers", stores) if set(stores) & set(txn.stores("customers")) else None
        rows["customers"] = last_customers(held, batches), stores
    if "listings" in wanted:
        rows["listings"] = merged_listings(listing_versions(txn, prepared) if listings is None else listings), stores
    if wanted <= set(rows):
        return rows
    orders, keys = stacked("sales_orders"), STAR_KEYS["sales_orders"]
    stored = bool(set(stores) & set(txn.stores("sales_orders")))
    again = stored_already(txn, orders, stores) if stored else None
    months = orders.select(*keys, month_of("sales_orders").alias("month"))

    def placed(found: DataFrame) -> DataFrame:
        """Rows with the month in which their order lies: where it is stored already, else that of its creation."""
        if "month" not in found.columns:
            found = found.join(months, keys)
        if again is None:
            return found
        return found.join(again.select(*keys, "known"), keys, "left").withColumn("month", F.coalesce("known", "month")).drop("known")

    touched = as_parts([tuple(r) for r in placed(months).select("store", "month").distinct().collect()])
    if "sales_orders" in wanted:
        if stored and set(touched) & set(txn.parts("sales_orders")):
            held = txn.read("sales_orders", parts=touched)
            orders = upsert_known(held, orders, again, keys, UPDATABLE["sales_orders"])
        rows["sales_orders"] = orders, touched
    for table in wanted & WITH_ORDER:
        new = reduce(DataFrame.unionByName, [dealt_out(p.spec, table, p.rows, placed) for p in prepared])
        if stored and set(touched) & set(txn.parts(table)):
            kept = without_children(txn.read(table, parts=touched, with_month=True), again, keys)
            new = by_month(kept).unionByName(new.select(*kept.columns))
        rows[table] = new, touched
    return rows


def stage_channels(txn: Txn, specs: list[ChannelSpec], landed: Landed, tables: set[str] | None = None) -> list[str]:
    """Stage the order tables (or some of them) for several channels at once; returns the stores touched."""
    unnamed = tables is not None and not tables & {"listings", "order_items"}
    parts = [(s, landed.changed(s.records, s.unnamed) if unnamed and s.records and s.unnamed else landed) for s in specs]
    prepared = prepare_channels(parts)
    txn.stage_all(order_table_rows(txn, prepared, tables))
    return sorted({s for p in prepared for s in p.stores})


def load_channel(wh: Warehouse, spec: ChannelSpec, landed: Landed, tables: set[str] | None = None) -> LoadReport:
    """One channel's landed orders into the order tables (or some of them), audited and published together."""
    txn = wh.begin()
    stage_channels(txn, [spec], landed, tables)
    return commit(txn, [t for t in ORDER_AUDIT if not tables or t in tables])


def stage_products(txn: Txn, products: DataFrame) -> list[str]:
    """Upsert products: SKU and description change, stored unit costs stay (new ones get the batch's)."""
    return _upsert_table(txn, "products", products)


def update_costs(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Products with matched costs applied (rounded half up to cents).

    ``costs`` holds one row per (store, sku) with a ``cost`` column; products
    without a cost keep theirs, and costs naming no product add nothing.
    """
    return prod.enrich_product_costs(products, costs).drop("matched")


def stage_costs(txn: Txn, costs: DataFrame, stores: list[str] | None = None) -> int:
    """Overwrite stored unit costs by exact (store, sku); never inserts. Returns the matched product count."""
    stores = stores if stores is not None else txn.stores("products")
    if not stores:
        return 0
    products, costs = txn.read("products", stores), written(costs, "costs")
    txn.stage("products", update_costs(products, costs), stores)
    n = products.join(costs, ["store", "sku"], "left_semi").count()
    log.info("unit costs updated for %d products", n)
    return n


def load_products(wh: Warehouse, products: DataFrame) -> LoadReport:
    """Upsert products in their own transaction."""
    txn = wh.begin()
    stage_products(txn, products)
    return commit(txn, ["products"])


def apply_costs(wh: Warehouse, costs: DataFrame) -> LoadReport:
    """Apply costs to stored products in their own transaction; reports the matched count."""
    txn = wh.begin()
    n = stage_costs(txn, costs)
    report = commit(txn, ["products"])
    report.extra["updated_products"] = n
    return report


def stage_ad_metrics(txn: Txn, rows: DataFrame) -> list[str]:
    """Stage ad metric rows (upserted by store, day and campaign); returns the stores touched."""
    return _upsert_table(txn, "ad_metrics", rows)


def load_ad_metrics(wh: Warehouse, rows: DataFrame) -> LoadReport:
    """Upsert ad metric rows in their own transaction."""
    txn = wh.begin()
    stage_ad_metrics(txn, rows)
    return commit(txn, ["ad_metrics"])


def stage_operating_costs(txn: Txn, rows: DataFrame) -> dict:
    """Upsert monthly operating costs; returns the loaded totals per cost type."""
    rows = written(rows, "operating-costs")
    _upsert_table(txn, "operating_costs", rows)
    return cost_totals(rows)


def cost_totals(rows: DataFrame) -> dict:
    """Loaded operating costs per type, which are also logged."""
    totals = {r["cost_type"]: r["total"] for r in rows.groupBy("cost_type").agg(F.sum("amount").alias("total")).collect()}
    for k, v in sorted(totals.items()):
        log.info("operating costs %s: %s", k, v)
    return totals


def load_operating_costs(wh: Warehouse, rows: DataFrame) -> LoadReport:
    """Upsert monthly operating costs in their own transaction; reports totals per type."""
    txn = wh.begin()
    totals = stage_operating_costs(txn, rows)
    report = commit(txn, [])
    report.extra["totals"] = totals
    return report


def create_star_schema(wh: Warehouse, specs: list[ChannelSpec], stores: list[str]) -> LoadReport:
    """Create the star tables that a warehouse lacks, and add the channel rows that it lacks for some stores.

    Existing tables and rows stay as they are, so a second call changes nothing.
    """
    txn = wh.begin()
    for table in STAR_DDL:
        if not wh.has_table(table):
            txn.add(wh.create_table(table))
    held = {(r["store"], r["channel_id"]) for r in wh.read("channels", stores).select("store", "channel_id").collect()}
    short = [store for store in stores if any((store, spec.channel_id) not in held for spec in specs)]
    if short:
        known = wh.read("channels", short)
        new = channels_table(txn.spark, specs, short).join(known, STAR_KEYS["channels"], "left_anti")
        txn.stage("channels", known.unionByName(new), short)
    return commit(txn, [])
