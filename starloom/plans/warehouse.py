"""Star tables on shared storage, split by store and month, and published together.

Layout under ``root``::

    <table>/v=<version>/store=<store>/month=<month>/part-*.parquet   data, one version folder per write
    published/number=<n>/part-*.parquet   the whole state after publish n: (table_name, store, month, version)

Orders lie in the month of their creation, their lines and fees in the same one, ad metrics and operating costs in
the month of their date; the other tables have one part per store. A load runs in a ``Txn``: it reads and rewrites only
the parts it touches, each to a fresh version folder (never over a path being read). ``publish`` then writes one entry
that names the current version of every part, so readers see all of a load or none of it.

A warehouse has one writer at a time. A second one gets a ``ConcurrentLoadError`` when it publishes.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import star_schema

# The month of tables that are not split by month, and of rows without a date.
WHOLE, UNDATED = "all", "none"
# The store of entries that belong to no store: marks, and tables created empty.
NO_STORE = "*"
DATED_BY = {"sales_orders": "created_at", "ad_metrics": "metric_date", "operating_costs": "metric_date"}
# Rows of these tables lie in their order's month, which their writer adds as a column ``month``.
WITH_ORDER = {"order_items", "order_fees"}
_STATE_DDL = "table_name string, store string, month string, version string"

Part = tuple[str, str]
State = dict[tuple[str, str, str], str]


class ConcurrentLoadError(RuntimeError):
    """Another load published, or began to, since this one read the warehouse."""


def month_text(date: Column | str) -> Column:
    """The month whose part holds the rows of a date."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


def month_of(table: str) -> Column:
    """The month whose part a row of ``table`` belongs to."""
    if table in WITH_ORDER:
        return F.col("month")
    if table in DATED_BY:
        return month_text(DATED_BY[table])
    return F.lit(WHOLE)


def as_parts(touched: list[str] | list[Part]) -> list[Part]:
    """Parts as they are; a store's name stands for its part of a table that is not split by month."""
    return sorted({(t, WHOLE) if isinstance(t, str) else (t[0], t[1]) for t in touched})


@dataclass
class Staged:
    """A written but unpublished table version: the parts it replaces, and those of them that hold rows."""

    table: str
    version: str
    touched: list[Part]
    written: list[Part]


@dataclass
class Warehouse:
    """``after_stop`` states that whatever run left an unfinished entry is dead, so that its number may be passed over."""

    spark: SparkSession
    root: str
    after_stop: bool = False
    _state: State | None = field(default=None, repr=False)
    _number: int = field(default=-1, repr=False)
    # Version folders that this object wrote.
    _made: set[str] = field(default_factory=set, repr=False)

    # -- published state --------------------------------------------------
    def _published(self, number: int | None = None) -> str:
        return f"{self.root}/published" + ("" if number is None else f"/number={number}")

    def state(self) -> State:
        """The current version of every part (tables x stores x months rows)."""
        if self._state is None:
            self._state = {}
            try:
                entries = self.spark.read.schema(f"{_STATE_DDL}, number bigint").parquet(self._published())
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
                return {}  # nothing published yet
            last = entries.agg(F.max("number")).first()[0]
            if last is not None:
                self._number = last
                rows = entries.where(F.col("number") == last).collect()
                self._state = {(r["table_name"], r["store"], r["month"]): r["version"] for r in rows}
        return dict(self._state)

    # -- reading ----------------------------------------------------------
    def read(
        self,
        table: str,
        stores: list[str] | None = None,
        overlay: State | None = None,
        parts: list[Part] | None = None,
        with_month: bool = False,
    ) -> DataFrame:
        """Rows of ``table`` as published (with ``overlay`` versions on top), optionally of some stores or parts."""
        held: dict[str, list[str]] = {}
        wanted = None if parts is None else set(as_parts(parts))
        for (name, store, month), version in (self.state() | (overlay or {})).items():
            if name == table and version and store != NO_STORE:
                if (stores is None or store in stores) and (wanted is None or (store, month) in wanted):
                    held.setdefault(version, []).append(f"{version}/{month}/{store}")
        schema = star_schema(table)
        columns = [*schema.fieldNames(), *["month"] * with_month]
        read_schema = star_schema(table).add("month", "string").add("v", "string")
        if not held:
            return self.spark.createDataFrame([], read_schema).select(*columns)
        # Parts are chosen by their partition values, since folder names escape some characters of store names.
        paths = [f"{self.root}/{table}/v={version}" for version in held]
        df = self.spark.read.schema(read_schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
        current = F.concat_ws("/", "v", "month", "store").isin([part for found in held.values() for part in found])
        return df.where(current).select(*columns)

    # -- writing ----------------------------------------------------------
    def write_version(self, table: str, rows: DataFrame, touched: list[str] | list[Part]) -> Staged:
        """Write the new content of the ``touched`` parts (or stores) of ``table`` to a fresh version folder."""
        version = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        columns = [F.col(f.name).cast(f.dataType) for f in star_schema(table).fields]
        rows = rows.select(*columns, month_of(table).alias("month"))
        if table in DATED_BY:
            # Few files for small months, and several tasks for a large one. Lines and fees come dealt out already.
            rows = rows.hint("rebalance", F.col("store"), F.col("month"))
        path = f"{self.root}/{table}/v={version}"
        rows.write.mode("errorifexists").option("compression", "zstd").partitionBy("store", "month").parquet(path)
        self._made.add(path)
        # Only the partition values are read back: one row per part reaches the driver.
        found = self.spark.read.schema("store string, month string").parquet(path).distinct().collect()
        return Staged(table, version, as_parts(touched), as_parts([tuple(r) for r in found]))

    def create_table(self, table: str) -> Staged:
        """Write ``table`` without rows, so that its columns and types are on disk before its first load."""
        version = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        empty = self.spark.createDataFrame([], star_schema(table))
        empty.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{table}/v={version}")
        return Staged(table, version, [(NO_STORE, WHOLE)], [(NO_STORE, WHOLE)])

    def remove_replaced(self, table: str) -> list[str]:
        """Remove version folders of ``table`` that no part uses any more, if this object wrote them; returns the others.

        Readers that still hold the state before the last ``publish`` fail afterwards.
        """
        root = f"{self.root}/{table}"
        current = {f"{root}/v={version}" for (name, *_), version in self.state().items() if name == table}
        if not current:
            return []
        # Only the partition values are read: one row per version reaches the driver.
        held = self.spark.read.schema("v string").option("basePath", root).parquet(root).distinct().collect()
        replaced = {f"{root}/v={r['v']}" for r in held} - current
        for folder in sorted(replaced & self._made):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return sorted(replaced - self._made)

    def has_table(self, table: str) -> bool:
        return any(name == table for name, *_ in self.state())

    def publish(self, staged: list[Staged], marks: dict[str, str] | None = None) -> int:
        """Make the staged versions (and marks) visible together; returns the entry's number.

        A mark is a named value published atomically with the data, such as the last micro-batch a stream committed.
        """
        state = self.state()
        state |= {(f"mark:{name}", NO_STORE, WHOLE): value for name, value in (marks or {}).items()}
        for s in staged:
            for part in s.touched:
                state.pop((s.table, *part), None)
            state |= {(s.table, *part): s.version for part in s.written if part in s.touched}
        number = self._number + 1
        entry = self.spark.createDataFrame([(*key, version) for key, version in state.items()], _STATE_DDL)
        while True:
            try:
                entry.coalesce(1).write.mode("errorifexists").parquet(self._published(number))
                break
            except AnalysisException as exc:
                if "PATH_ALREADY_EXISTS" not in str(exc):
                    raise
                if not self.after_stop or self._finished(number):
                    raise ConcurrentLoadError(f"entry {number} of {self.root} is another load's") from exc
                number += 1
        self._state, self._number = state, number
        return number

    def _finished(self, number: int) -> bool:
        try:
            return bool(self.spark.read.schema(_STATE_DDL).parquet(self._published(number)).take(1))
        except AnalysisException:
            return False

    def mark(self, name: str) -> str | None:
        return self.state().get((f"mark:{name}", NO_STORE, WHOLE))

    def begin(self) -> Txn:
        return Txn(self)


@dataclass
class Txn:
    """Staged versions of one load; its own reads see them, other readers do not until ``publish``."""

    wh: Warehouse
    staged: list[Staged] = field(default_factory=list)
    overlay: dict[tuple[str, str, str], str | None] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def read(self, table: str, stores: list[str] | None = None, parts: list[Part] | None = None, with_month: bool = False):
        return self.wh.read(table, stores, self.overlay, parts, with_month)

    def parts(self, table: str) -> list[Part]:
        """The parts of ``table`` that hold rows."""
        state = self.wh.state() | self.overlay
        return sorted((s, m) for (name, s, m), version in state.items() if name == table and version and s != NO_STORE)

    def stores(self, table: str) -> list[str]:
        return sorted({store for store, _ in self.parts(table)})

    def touched(self, table: str) -> list[Part]:
        """The parts of ``table`` that this load replaces."""
        return sorted({part for s in self.staged if s.table == table for part in s.touched})

    def stage(self, table: str, rows: DataFrame, touched: list[str] | list[Part]) -> Staged:
        return self.stage_all({table: (rows, touched)})[0]

    def stage_all(self, items: dict[str, tuple[DataFrame, list]]) -> list[Staged]:
        """Stage several independent tables at once: their writes run as concurrent Spark jobs.

        Each table's new rows must not read another table staged in the same
        call (they would not see each other's versions).
        """
        with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
            jobs = [pool.submit(self.wh.write_version, t, rows, touched) for t, (rows, touched) in items.items()]
            done = [job.result() for job in jobs]
        for s in done:
            self.add(s)
        return done

    def add(self, s: Staged) -> None:
        self.staged.append(s)
        self.overlay |= {(s.table, *part): s.version if part in s.written else None for part in s.touched}

    def publish(self) -> int:
        # Later versions of a part replace earlier ones, in the order of staging.
        return self.wh.publish(self.staged, self.marks)


def new_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse in a new, empty folder (nothing to read yet)."""
    return Warehouse(spark, root.rstrip("/"), _state={})


def warehouse_at(spark: SparkSession, root: str, after_stop: bool = False) -> Warehouse:
    """An existing warehouse; its state is read on first use."""
    return Warehouse(spark, root.rstrip("/"), after_stop)
