"""Readers of the landed tables, always with their explicit schemas.

A landed table is one Parquet dataset per API endpoint under a common folder,
named after the endpoint (``<folder>/<name>.parquet``). Reading with the
declared schema keeps ids as text and money as decimals whatever the writer
inferred, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import copy
import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import landed_schema
from starloom.sources.costs import normalize_headers, require_columns

TABLES = (
    "ml_order_records",
    "ml_shipments",
    "shopee_order_list",
    "shopee_order_details",
    "shopee_escrow",
    "cost_lists",
    "ad_campaigns",
    "ad_metric_records",
    "ad_account_metrics",
    "billing_periods",
    "billing_charges",
)


def table_path(tables_dir: str, name: str) -> str:
    """Where a landed table lives under a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table with its declared schema; a cost list must have its SKU and cost columns itself."""
    schema, path = landed_schema(name), table_path(tables_dir, name)
    if name != "cost_lists":
        return spark.read.schema(schema).parquet(path)
    # Sheets are typed by hand: a declared schema would fill a missing or misspelt column with nulls.
    rows = require_columns(normalize_headers(spark.read.parquet(path)), ["sku", "cost"], "cost list")
    return rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    )


def to_datetime(value) -> _dt.datetime:
    """``datetime``, ``date`` or ISO text as an aware datetime (UTC when no zone is given)."""
    if isinstance(value, _dt.datetime):
        dt = value
    elif isinstance(value, _dt.date):
        dt = _dt.datetime(value.year, value.month, value.day)
    else:
        dt = _dt.datetime.fromisoformat(str(value).strip())
    return dt if dt.tzinfo is not None else dt.replace(tzinfo=_dt.timezone.utc)


def as_instant(value) -> Column:
    """A literal instant, independent of the session time zone."""
    micros = int(to_datetime(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


class Landed:
    """The landed tables of one folder, optionally limited to rows landed in ``[since, until)``.

    The limit splits the landed history into successive loads: everything
    before a cut is one load, everything at or after it the next. ``stores`` limits every table to some stores.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, since=None, until=None, share: bool = False, stores=None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.since = since
        self.until = until
        self.share = share
        self.stores = stores
        self._shared: dict[str, DataFrame] = {}
        self._changes: dict[str, Callable[[DataFrame], DataFrame]] = {}

    def shared_result(self, name: str, build) -> DataFrame:
        """``build()``, or with sharing on, its result written once as a table and read back.

        A job that derives several outputs from the same intermediate (the
        current orders) would otherwise recompute it per output, because
        each branch prunes different columns and Spark cannot reuse the
        shuffle. The table goes to a fresh folder under the shared root, is
        written in one job, and cuts the lineage; each branch then reads
        only the columns it needs.
        """
        if not self.share:
            return build()
        if name not in self._shared:
            from starloom.session import fresh_dir

            df = build()
            path = fresh_dir(self.spark, f"shared-{name}")
            df.write.mode("errorifexists").parquet(path)
            self._shared[name] = self.spark.read.schema(df.schema).parquet(path)
        return self._shared[name]

    def whole(self, name: str) -> DataFrame:
        return self._selected(read_landed(self.spark, self.tables_dir, name))

    def _selected(self, df: DataFrame) -> DataFrame:
        return df if self.stores is None else df.filter(F.col("store").isin(self.stores))

    def table(self, name: str) -> DataFrame:
        df = self.whole(name)
        if "landed_at" not in df.columns:
            return df
        if self.since is not None:
            df = df.filter(F.col("landed_at") >= as_instant(self.since))
        if self.until is not None:
            df = df.filter(F.col("landed_at") < as_instant(self.until))
        return self._changed(name, df)

    def _changed(self, name: str, df: DataFrame) -> DataFrame:
        return self._changes[name](df) if name in self._changes else df

    def before(self, cut) -> "Landed":
        return self._limited(until=cut)

    def after(self, cut) -> "Landed":
        return self._limited(since=cut)

    def of_stores(self, stores: list[str]) -> "Landed":
        return self._limited(stores=stores)

    def changed(self, name: str, change: Callable[[DataFrame], DataFrame]) -> "Landed":
        """The landed tables with ``change`` applied to the rows that ``table`` gives of one of them."""
        return self._limited(_changes={**self._changes, name: change})

    def _limited(self, **limits) -> "Landed":
        part = copy.copy(self)
        part.__dict__.update(limits, _shared={})
        return part

    def order_stores(self) -> list[str]:
        """Every store with landed orders."""
        return self.stores_of("ml_order_records", "shopee_order_details")

    def stores_of(self, *names: str) -> list[str]:
        """Every store with rows in some landed tables (one row per store reaches the driver)."""
        stores = reduce(DataFrame.union, [self.table(name).select("store").distinct() for name in names])
        return sorted({r["store"] for r in stores.where("store is not null").collect()})


class BatchLanded(Landed):
    """Landed tables where some tables are given DataFrames (a micro-batch), the rest read whole."""

    def __init__(self, spark: SparkSession, tables_dir: str, batches: dict[str, DataFrame]):
        super().__init__(spark, tables_dir)
        self.batches = batches

    def table(self, name: str) -> DataFrame:
        if name in self.batches:
            return self._changed(name, self._selected(self.batches[name]))
        return super().table(name)
