"""Invoices to monthly operating costs: period choice, summary-or-details, classification, sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import money, parse_date_text, strip_space
from starloom.operators.calendars import month_spine
from starloom.operators.latest import distinct_slots
from starloom.schemas import MONEY_IN

# Charge classification rules. A charge type (trimmed, upper-cased) equal to
# one of the codes decides directly; otherwise the first rule, in this order,
# whose label text occurs in the lower-cased label wins. Accents are not folded.
COST_RULES = [
    ("ARMAZENAMENTO_FULL", ["STORAGE"], ["full storage", "storage", "armazenamento", "almacenamiento"]),
    ("COLETA_FULL", ["FULFILLMENT"], ["fulfillment", "full fulfillment", "inbound", "coleta"]),
    ("DEVOLUCAO", ["RETURN"], ["return", "devolução", "devolucion", "devolucao"]),
    (
        "CUSTO_AFILIADO",
        ["AFFILIATES", "PADS_AFFILIATES", "AFFILIATE_PROGRAM", "PRODUCT_ADS_AFFILIATES"],
        ["afiliado", "afiliados", "affiliate", "campanha de afiliados", "porcentagem de parceria"],
    ),
]

CHARGE_COLUMNS = [
    "store", "page_seq", "position", "period_key", "source", "billing_group", "charge_type", "label", "amount",
]


def scan_billing_periods(periods: DataFrame) -> DataFrame:
    """Distinct non-empty period keys per store across billing groups, ordered."""
    return (
        periods.filter(F.col("period_key").isNotNull() & (F.col("period_key") != ""))
        .select("store", "period_key")
        .distinct()
        .orderBy("store", "period_key")
    )


def scan_billing_charges(charges: DataFrame) -> DataFrame:
    """One row per charge slot (exact copies once), columns as landed."""
    return distinct_slots(charges).select(*CHARGE_COLUMNS)


def billing_periods_in_range(periods: DataFrame, start, end) -> DataFrame:
    """Catalogue keys within [first of start's month, first of end's month]; every month when a store has none.

    A store whose catalogue holds keys, none of them in range, gets nothing.
    """
    start_m = F.trunc(F.lit(start).cast("date"), "MM")
    end_m = F.trunc(F.lit(end).cast("date"), "MM")
    catalogue = (
        periods.filter(F.col("period_key").isNotNull() & (F.col("period_key") != ""))
        .select("store", "period_key")
        .distinct()
    )
    keyed = catalogue.select("store", "period_key", parse_date_text("period_key").alias("period_date"))
    in_range = keyed.filter(F.col("period_date").between(start_m, end_m))
    empty_stores = periods.select("store").distinct().join(catalogue.select("store").distinct(), "store", "left_anti")
    spine = month_spine(
        empty_stores.select("store", F.lit(start).cast("date").alias("start"), F.lit(end).cast("date").alias("end"))
    ).select("store", "period_key", F.col("month_start").alias("period_date"))
    return in_range.unionByName(spine)


def billing_detail_fallback(charges: DataFrame, selected: DataFrame) -> DataFrame:
    """Charges of selected periods: the summary when it has any charge, else the details."""
    c = charges.join(selected.select("store", "period_key"), ["store", "period_key"], "left_semi")
    has_summary = c.filter(F.col("source") == "summary").select("store", "period_key").distinct()
    summary = c.filter(F.col("source") == "summary")
    details = c.filter(F.col("source") == "details").join(has_summary, ["store", "period_key"], "left_anti")
    return summary.unionByName(details).select(*CHARGE_COLUMNS)


def cost_type(charge_type: Column, label: Column) -> Column:
    """The operating cost type of a charge, or null when no rule matches."""
    t = F.upper(strip_space(charge_type))
    lab = F.lower(label)
    expr = None
    for name, codes, _ in COST_RULES:
        expr = (F.when(t.isin(codes), F.lit(name)) if expr is None else expr.when(t.isin(codes), F.lit(name)))
    for name, _, texts in COST_RULES:
        for text in texts:
            expr = expr.when(lab.contains(text), F.lit(name))
    return expr


def classify_charges(charges: DataFrame) -> DataFrame:
    """Classified charges with the absolute amount (0 when null); unmatched charges dropped."""
    return (
        charges.select(
            "store", "page_seq", "position", "period_key",
            cost_type(F.col("charge_type"), F.col("label")).alias("cost_type"),
            F.abs(F.coalesce(F.col("amount"), F.lit(0))).cast(MONEY_IN).alias("amount"),
        )
        .filter(F.col("cost_type").isNotNull())
    )


def monthly_operating_costs(classified: DataFrame) -> DataFrame:
    """Exact sums per (store, period, cost type), rounded once; zero totals stay."""
    return classified.groupBy("store", "period_key", "cost_type").agg(F.sum("amount").alias("amount")).select(
        "store",
        parse_date_text("period_key").alias("metric_date"),
        "cost_type",
        money("amount").alias("amount"),
    )


def operating_cost_summary(monthly: DataFrame) -> DataFrame:
    """Total per (store, cost type) over the loaded periods, with the number of periods."""
    return monthly.groupBy("store", "cost_type").agg(
        F.sum("amount").cast("decimal(18,2)").alias("total"),
        F.count(F.lit(1)).alias("n_periods"),
    )
