"""Advertising jobs: campaign scans, metric mapping, fallbacks, coverage and ad metric loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import ads
from starloom.operators.calendars import backward_windows
from starloom.plans.loads import load_ad_metrics
from starloom.plans.warehouse import new_warehouse
from starloom.session import ensure_utc, fresh_dir
from starloom.sources import ads as ads_src
from starloom.sources.landed import Landed

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2026-06-30"
DEFAULT_CUT = "2026-01-01T00:00:00Z"


def _landed(spark: SparkSession, tables_dir: str) -> Landed:
    ensure_utc(spark)
    return Landed(spark, tables_dir)


# -- views ------------------------------------------------------------------
def ml_metrics_view(L: Landed) -> DataFrame:
    """ML campaign metric rows of the landed records, named from the campaign list."""
    return ads.ml_ad_metrics(L.table("ad_metric_records"), ads_src.scan_ml_ads(L.whole("ad_campaigns")))


def shopee_metrics_view(L: Landed, zone: str = "UTC") -> DataFrame:
    """Shopee campaign metric rows of the landed records, prefixed and named."""
    return ads.shopee_ad_metrics(L.table("ad_metric_records"), ads_src.scan_shopee_ads(L.whole("ad_campaigns")), zone)


def fallback_view(L: Landed) -> DataFrame:
    """Consolidated account rows for requested ML days without campaign records."""
    return ads.account_fallback(L.table("ad_account_metrics"), L.table("ad_metric_records"))


def ml_ads_view(L: Landed, date_from=None, date_to=None) -> DataFrame:
    """ML rows an ads load writes for a range of requested days."""
    return ads.ml_ads_rows(ml_metrics_view(L), fallback_view(L), date_from, date_to)


def shopee_ads_view(L: Landed, date_from=None, date_to=None) -> DataFrame:
    """Shopee rows an ads load writes for request windows within a range."""
    return ads.shopee_ads_rows(shopee_metrics_view(L), date_from, date_to)


def ad_metrics_view(L: Landed, date_from=None, date_to=None) -> DataFrame:
    """Both channels' ad rows that loads of a range of requests write; without dates, of all requests."""
    return ml_ads_view(L, date_from, date_to).unionByName(shopee_ads_view(L, date_from, date_to))


# -- jobs -------------------------------------------------------------------
def scan_ml_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ML campaign per store with its display name."""
    return ads_src.scan_ml_ads(_landed(spark, tables_dir).whole("ad_campaigns"))


def scan_shopee_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prefixed Shopee campaign per store; campaigns without an id skipped."""
    return ads_src.scan_shopee_ads(_landed(spark, tables_dir).whole("ad_campaigns"))


def ml_ad_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dated campaign metric row per ML metric record, whatever its field names."""
    return ml_metrics_view(_landed(spark, tables_dir)).drop("request_from", "request_to")


def shopee_ad_metrics(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """One dated, prefixed campaign metric row per Shopee metric record (dates in ``zone``)."""
    return shopee_metrics_view(_landed(spark, tables_dir), zone).drop("request_from", "request_to")


def sum_shopee_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopee metric rows summed per day, campaign and name."""
    return ads.sum_shopee_ads(shopee_metrics_view(_landed(spark, tables_dir)))


def ads_account_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-level rows as campaign CONSOLIDADO for requested days without campaign records."""
    return fallback_view(_landed(spark, tables_dir)).drop("request_date")


def campaign_windows(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Every campaign x every request period of its channel, with how many metric records landed for it.

    Periods are the days of the range (ML) or the 15-day windows ending at
    its end (Shopee); each campaign row is expanded by its own periods.
    """
    L = _landed(spark, tables_dir)
    span = [F.lit(start).cast("date").alias("start"), F.lit(end).cast("date").alias("end")]
    days = F.when(F.col("start") <= F.col("end"), F.sequence("start", "end"))
    ml = ads_src.scan_ml_ads(L.whole("ad_campaigns")).select("store", "campaign_id", F.lit(1).alias("channel_id"), *span)
    ml = ml.select("store", "campaign_id", "channel_id", F.explode(days).alias("period_from"))
    shopee = ads_src.scan_shopee_ads(L.whole("ad_campaigns")).select(
        F.struct("store", F.col("source_id").alias("campaign_id"), F.lit(2).alias("channel_id")).alias("store"), *span
    )
    grid = ml.withColumn("period_to", F.col("period_from")).unionByName(
        backward_windows(shopee).select(
            "store.*", F.col("window_from").alias("period_from"), F.col("window_to").alias("period_to")
        )
    )
    counts = (
        L.table("ad_metric_records")
        .groupBy("store", "channel_id", "campaign_id", F.col("request_from").alias("period_from"),
                 F.col("request_to").alias("period_to"))
        .agg(F.count_distinct("page_seq", "position").alias("n_records"))
    )
    return grid.join(counts, ["store", "channel_id", "campaign_id", "period_from", "period_to"], "left").select(
        "store", "channel_id", "campaign_id", "period_from", "period_to",
        F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
    )


def _load(spark: SparkSession, rows: DataFrame) -> DataFrame:
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    load_ad_metrics(wh, rows)
    return wh.read("ad_metrics")


def ml_ads_load(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    """ML campaign metrics and the account fallback for a range of requested days, upserted into ad metrics."""
    return _load(spark, ml_ads_view(_landed(spark, tables_dir), date_from, date_to))


def shopee_ads_load(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Summed Shopee campaign metrics for request windows within a range, upserted into ad metrics."""
    return _load(spark, shopee_ads_view(_landed(spark, tables_dir), date_from, date_to))


def union_ad_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both channels' ad metrics in one table (Shopee ids prefixed ``SHP_``)."""
    return ad_metrics_view(_landed(spark, tables_dir))


def upsert_ad_metrics(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Load ads landed before ``cut``, then apply the load of those landed after it (values overwrite)."""
    L = _landed(spark, tables_dir)
    wh = new_warehouse(spark, fresh_dir(spark, "star"))
    load_ad_metrics(wh, ad_metrics_view(L.before(cut)))
    load_ad_metrics(wh, ad_metrics_view(L.after(cut)))
    return wh.read("ad_metrics")
