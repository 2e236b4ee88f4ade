"""Billing jobs: period catalogue, charges, classification, monthly operating costs and their load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import billing as bill
from starloom.plans.loads import load_operating_costs
from starloom.plans.warehouse import new_warehouse
from starloom.session import ensure_utc, fresh_dir
from starloom.sources.landed import Landed

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2026-06-30"
DEFAULT_CUT = "2026-01-01T00:00:00Z"


def _landed(spark: SparkSession, tables_dir: str) -> Landed:
    ensure_utc(spark)
    return Landed(spark, tables_dir)


def selected_periods(L: Landed, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Billing periods chosen for ``[start, end]``."""
    return bill.billing_periods_in_range(L.whole("billing_periods"), start, end)


def monthly_view(L: Landed, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Monthly operating costs of the periods chosen for ``[start, end]`` (catalogue always whole)."""
    charges = bill.scan_billing_charges(L.table("billing_charges"))
    kept = bill.billing_detail_fallback(charges, selected_periods(L, start, end))
    return bill.monthly_operating_costs(bill.classify_charges(kept))


def scan_billing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's distinct non-empty period keys, ordered."""
    return bill.scan_billing_periods(_landed(spark, tables_dir).whole("billing_periods"))


def scan_billing_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed charge slot, columns as landed."""
    return bill.scan_billing_charges(_landed(spark, tables_dir).table("billing_charges"))


def billing_periods_in_range(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Catalogue periods within the month range, or every month for a store without a catalogue."""
    return selected_periods(_landed(spark, tables_dir), start, end)


def billing_detail_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges of the chosen periods: summaries, or details where a period has no summary."""
    L = _landed(spark, tables_dir)
    return bill.billing_detail_fallback(bill.scan_billing_charges(L.table("billing_charges")), selected_periods(L))


def classify_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every charge classified into an operating cost type; unmatched charges dropped."""
    return bill.classify_charges(bill.scan_billing_charges(_landed(spark, tables_dir).table("billing_charges")))


def monthly_operating_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified charges summed per store, period and cost type."""
    return monthly_view(_landed(spark, tables_dir))


def operating_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating cost per store and type over the loaded periods."""
    return bill.operating_cost_summary(monthly_view(_landed(spark, tables_dir)))


def operating_costs_load(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Invoices into the operating costs table of a fresh warehouse (totals per type are logged)."""
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    load_operating_costs(wh, monthly_view(_landed(spark, tables_dir), start, end))
    return wh.read("operating_costs")


def upsert_operating_costs(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Load charges landed before ``cut``, then those landed after it; amounts overwrite, never add."""
    L = _landed(spark, tables_dir)
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    load_operating_costs(wh, monthly_view(L.before(cut)))
    load_operating_costs(wh, monthly_view(L.after(cut)))
    return wh.read("operating_costs")
