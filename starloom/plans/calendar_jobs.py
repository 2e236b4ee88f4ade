"""Calendar jobs: per-store ranges from the landed tables expanded into days, windows and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import calendars as cal
from starloom.session import ensure_utc
from starloom.sources.landed import Landed

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2026-06-30"


def _landed(spark: SparkSession, tables_dir: str) -> Landed:
    ensure_utc(spark)
    return Landed(spark, tables_dir)


def _request_ranges(records: DataFrame) -> DataFrame:
    return records.groupBy("store").agg(F.min("request_from").alias("start"), F.max("request_to").alias("end"))


def day_spine(spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Every day of each store's requested ad range, both ends included."""
    if ranges is None:
        ranges = _request_ranges(_landed(spark, tables_dir).table("ad_metric_records"))
    return cal.day_spine(ranges)


def forward_windows(spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """15-day epoch windows from the start of each store's listed order range."""
    if ranges is None:
        ranges = (
            _landed(spark, tables_dir)
            .table("shopee_order_list")
            .groupBy("store")
            .agg(F.min("window_from").alias("start"), F.max("window_to").alias("end"))
        )
    return cal.forward_windows(ranges)


def backward_windows(spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """15-day windows ending at the end of each store's Shopee ad request range."""
    if ranges is None:
        recs = _landed(spark, tables_dir).table("ad_metric_records").filter(F.col("channel_id") == 2)
        ranges = _request_ranges(recs)
    return cal.backward_windows(ranges)


def month_spine(
    spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """First day of every month of each billing store's range."""
    if ranges is None:
        ranges = (
            _landed(spark, tables_dir)
            .whole("billing_periods")
            .select("store")
            .distinct()
            .select("store", F.lit(start).cast("date").alias("start"), F.lit(end).cast("date").alias("end"))
        )
    return cal.month_spine(ranges)
