"""Campaign lists of both channels, one campaign per store and id with its display name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.latest import latest_per_key

ML_UNNAMED = "Campanha Sem Nome"
SHOPEE_UNNAMED = "Campanha_Sem_Nome"
SHOPEE_PREFIX = "SHP_"


def _named(campaigns: DataFrame, default: str) -> DataFrame:
    """Per (store, campaign_id): the name landed last (then the greatest); null names get ``default``."""
    latest = latest_per_key(campaigns, ["store", "campaign_id"], ["landed_at", "campaign_name"])
    return latest.select(
        "store", "campaign_id", F.coalesce(F.col("campaign_name"), F.lit(default)).alias("campaign_name")
    )


def scan_ml_ads(campaigns: DataFrame) -> DataFrame:
    """ML campaigns, one per store and id, with their display names."""
    return _named(campaigns.filter(F.col("channel_id") == 1), ML_UNNAMED)


def scan_shopee_ads(campaigns: DataFrame) -> DataFrame:
    """Shopee campaigns with an id, prefixed ``SHP_`` (the landed id kept as ``source_id``)."""
    c = campaigns.filter((F.col("channel_id") == 2) & F.col("campaign_id").isNotNull() & (F.col("campaign_id") != ""))
    return _named(c, SHOPEE_UNNAMED).select(
        "store",
        F.concat(F.lit(SHOPEE_PREFIX), F.col("campaign_id")).alias("campaign_id"),
        F.col("campaign_id").alias("source_id"),
        "campaign_name",
    )
