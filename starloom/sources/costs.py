"""Cost lists: sheets and JSON lists of unit costs per SKU, read as text and validated.

Every cell arrives as text. SKUs are normalised (white space, one trailing
``.0``). Sheet costs accept a decimal comma (every comma becomes a point);
JSON costs accept only a point. Rows with a null SKU, the SKU ``nan`` or a
cost that is no number are rejected; zero and negative costs are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import normalize_sku, parse_cost_comma, parse_cost_point

SHEET_KINDS = ("sheet", "bulk_sheet")
JSON_KIND = "json"


class MissingColumnError(ValueError):
    """A cost list lacks a required column."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and trim column names, as typed by hand in spreadsheets."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def require_columns(df: DataFrame, required: list[str], what: str) -> DataFrame:
    """Fail with a clear message when a cost list lacks a required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s) {missing}; found {df.columns}")
    return df


def _checked(rows: DataFrame, kind: str | None) -> DataFrame:
    """Rows with the parsed sku, cost and the rejection reason (null when valid).

    With ``kind`` None, each row is parsed by the rules of its own ``source``.
    """
    rows = require_columns(normalize_headers(rows), ["sku", "cost"], f"cost list '{kind or 'any'}'")
    if kind is None:
        cost = F.when(F.col("source") == JSON_KIND, parse_cost_point("cost")).otherwise(parse_cost_comma("cost"))
    elif kind == JSON_KIND:
        cost = parse_cost_point("cost")
    else:
        cost = parse_cost_comma("cost")
    sku = normalize_sku("sku")
    reason = (
        F.when(F.col("sku").isNull(), F.lit("null_sku"))
        .when(sku == "nan", F.lit("nan_sku"))
        .when(cost.isNull(), F.lit("bad_cost"))
    )
    return rows.select(
        "*",
        sku.alias("_sku"),
        cost.alias("_cost"),
        reason.alias("_reason"),
    )


def _valid(rows: DataFrame, kind: str) -> DataFrame:
    c = _checked(rows, kind).filter(F.col("_reason").isNull())
    return c.select("store", "row_num", F.col("_sku").alias("sku"), F.col("_cost").alias("cost"))


def scan_cost_sheet(cost_lists: DataFrame, kind: str = "sheet") -> DataFrame:
    """Valid rows of one sheet kind (``sheet`` or ``bulk_sheet``), decimal comma accepted."""
    if kind not in SHEET_KINDS:
        raise ValueError(f"sheet kind must be one of {SHEET_KINDS}")
    return _valid(cost_lists.filter(F.col("source") == kind), kind)


def scan_cost_json(cost_lists: DataFrame) -> DataFrame:
    """Valid rows of the JSON cost list, point separator only."""
    return _valid(cost_lists.filter(F.col("source") == JSON_KIND), JSON_KIND)


def scan_cost_kind(cost_lists: DataFrame, kind: str) -> DataFrame:
    """Valid rows of one cost list kind."""
    return scan_cost_json(cost_lists) if kind == JSON_KIND else scan_cost_sheet(cost_lists, kind)


def rejected_cost_rows(cost_lists: DataFrame) -> DataFrame:
    """Every rejected row with its reason, each checked by the rules of its own source."""
    c = _checked(cost_lists.filter(F.col("source").isin(*SHEET_KINDS, JSON_KIND)), None)
    return c.filter(F.col("_reason").isNotNull()).select(
        "row_num",
        "store",
        "source",
        F.col("sku").alias("raw_sku"),
        F.col("cost").alias("raw_cost"),
        F.col("_reason").alias("reason"),
    )
