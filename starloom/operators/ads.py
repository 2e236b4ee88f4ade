"""Daily campaign metrics of both channels, whatever the field names of the landed records.

Metric records carry their measures in a ``map<string,string>`` because the
APIs use alternative key names. Two kinds of default apply: "first key
present" (a present null stays null) and "first truthy" for dates. Campaign
lists are small (bounded by the number of campaigns) and join by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import map_first_present, map_get, map_nonempty, money, parse_date_text, text_to_long
from starloom.functions.columns import parse_decimal, strip_space
from starloom.operators.latest import distinct_slots, latest_per_key
from starloom.schemas import MONEY
from starloom.sources.ads import ML_UNNAMED, SHOPEE_PREFIX, SHOPEE_UNNAMED

CONSOLIDATED_ID = "CONSOLIDADO"
CONSOLIDATED_NAME = "Custos Gerais da Conta"

# Alternative field names of each measure, in priority order.
ML_KEYS = {
    "impressions": ["impressions", "prints"],
    "clicks": ["clicks"],
    "cost": ["cost", "consumed_budget"],
    "revenue": ["amount_total", "amount", "gmv"],
}
SHOPEE_KEYS = {
    "impressions": ["impression", "views"],
    "clicks": ["click", "clicks"],
    "cost": ["expense", "cost"],
    "revenue": ["gmv", "direct_gmv"],
}

AD_COLUMNS = ["store", "metric_date", "campaign_id", "campaign_name", "impressions", "clicks", "cost", "revenue"]


def _count(v: Column) -> Column:
    return text_to_long(v)


def _amount(v: Column) -> Column:
    return money(parse_decimal(strip_space(v), "decimal(28,6)"))


def _ml_measures(fields: str = "fields") -> list[Column]:
    """Measures by first present key; no key gives 0, a present null stays null."""
    zero = F.lit("0")
    return [
        _count(map_first_present(fields, ML_KEYS["impressions"], zero)).alias("impressions"),
        _count(map_first_present(fields, ML_KEYS["clicks"], zero)).alias("clicks"),
        _amount(map_first_present(fields, ML_KEYS["cost"], zero)).alias("cost"),
        _amount(map_first_present(fields, ML_KEYS["revenue"], zero)).alias("revenue"),
    ]


def _ml_date(fallback: Column) -> Column:
    """``date``, else ``day`` (present and non-empty), else the requested day; text that is no date drops."""
    text = F.coalesce(map_nonempty("fields", "date"), map_nonempty("fields", "day"))
    return F.when(text.isNotNull(), parse_date_text(text)).otherwise(fallback)


def ml_ad_metrics(records: DataFrame, ml_campaigns: DataFrame) -> DataFrame:
    """One dated campaign row per ML metric record (slot copies once)."""
    recs = distinct_slots(records.filter(F.col("channel_id") == 1))
    names = ml_campaigns.select("store", "campaign_id", F.col("campaign_name").alias("_name"))
    mapped = recs.select(
        "store", "page_seq", "position", "campaign_id", "request_from", "request_to",
        _ml_date(F.col("request_to")).alias("metric_date"),
        *_ml_measures(),
    ).filter(F.col("metric_date").isNotNull())
    return mapped.join(names, ["store", "campaign_id"], "left").select(
        "store", "page_seq", "position", "metric_date", "campaign_id",
        F.substring(F.coalesce(F.col("_name"), F.lit(ML_UNNAMED)), 1, 255).alias("campaign_name"),
        "impressions", "clicks", "cost", "revenue", "request_from", "request_to",
    )


def _shopee_date(zone: str) -> Column:
    ts = map_get("fields", "timestamp")
    ts_num = parse_decimal(strip_space(ts), "decimal(38,6)")
    truthy_ts = F.map_contains_key("fields", F.lit("timestamp")) & ts.isNotNull() & (ts != "") & (
        ts_num.isNull() | (ts_num != 0)
    )
    from_ts = F.to_date(F.from_utc_timestamp(F.timestamp_seconds(ts_num.cast("bigint")), zone))
    return (
        F.when(truthy_ts, from_ts)
        .when(F.map_contains_key("fields", F.lit("date")), parse_date_text(map_get("fields", "date")))
        .otherwise(F.col("request_to"))
    )


def _shopee_measures() -> list[Column]:
    """First present key; no key or a null value gives 0."""
    out = []
    for name, keys in SHOPEE_KEYS.items():
        v = F.coalesce(map_first_present("fields", keys), F.lit("0"))
        out.append((_count(v) if name in ("impressions", "clicks") else _amount(v)).alias(name))
    return out


def shopee_ad_metrics(records: DataFrame, shopee_campaigns: DataFrame, zone: str = "UTC") -> DataFrame:
    """One dated, prefixed campaign row per Shopee metric record with a campaign id (slot copies once)."""
    recs = distinct_slots(
        records.filter((F.col("channel_id") == 2) & F.col("campaign_id").isNotNull() & (F.col("campaign_id") != ""))
    )
    names = shopee_campaigns.select("store", "campaign_id", F.col("campaign_name").alias("_name"))
    mapped = recs.select(
        "store", "page_seq", "position",
        F.concat(F.lit(SHOPEE_PREFIX), F.col("campaign_id")).alias("campaign_id"),
        "request_from", "request_to",
        _shopee_date(zone).alias("metric_date"),
        *_shopee_measures(),
    ).filter(F.col("metric_date").isNotNull())
    return mapped.join(names, ["store", "campaign_id"], "left").select(
        "store", "page_seq", "position", "metric_date", "campaign_id",
        F.substring(F.coalesce(F.col("_name"), F.lit(SHOPEE_UNNAMED)), 1, 255).alias("campaign_name"),
        "impressions", "clicks", "cost", "revenue", "request_from", "request_to",
    )


def sum_shopee_ads(rows: DataFrame) -> DataFrame:
    """Sum the measures per (store, day, campaign, name): overlapping windows add up."""
    return rows.groupBy("store", "metric_date", "campaign_id", "campaign_name").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("cost").cast(MONEY).alias("cost"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )


def covered_days(records: DataFrame) -> DataFrame:
    """Distinct (store, request_date) days that have at least one ML campaign record."""
    return (
        records.filter(F.col("channel_id") == 1)
        .select("store", F.col("request_to").alias("request_date"))
        .distinct()
    )


def account_fallback(account: DataFrame, records: DataFrame) -> DataFrame:
    """Account-level rows, as campaign ``CONSOLIDADO``, for requested days without any ML campaign record."""
    return account_fallback_for(account, covered_days(records))


def account_fallback_for(account: DataFrame, covered: DataFrame) -> DataFrame:
    """The account fallback against a given set of covered (store, request_date) days.

    The covered days are bounded by stores x days and joined as an anti join.
    """
    acct = latest_per_key(account, ["store", "request_date", "landed_at"], ["advertiser_id"])
    qualifying = acct.join(covered.select("store", "request_date"), ["store", "request_date"], "left_anti")
    mapped = qualifying.select(
        "store", "request_date", "landed_at",
        _ml_date(F.col("request_date")).alias("metric_date"),
        *_ml_measures(),
    ).filter(F.col("metric_date").isNotNull())
    best = latest_per_key(mapped, ["store", "metric_date"], ["landed_at", "request_date"])
    return best.select(
        "store", "metric_date",
        F.lit(CONSOLIDATED_ID).alias("campaign_id"),
        F.lit(CONSOLIDATED_NAME).alias("campaign_name"),
        "impressions", "clicks", "cost", "revenue", "request_date",
    )


def ml_ads_rows(metrics: DataFrame, fallback: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """ML rows of an ads load: campaign rows (last record per day and campaign wins) plus fallback rows."""
    m = metrics
    f = fallback
    if date_from is not None:
        m = m.filter(F.col("request_to") >= F.lit(date_from).cast("date"))
        f = f.filter(F.col("request_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        m = m.filter(F.col("request_to") <= F.lit(date_to).cast("date"))
        f = f.filter(F.col("request_date") <= F.lit(date_to).cast("date"))
    campaigns = latest_per_key(m, ["store", "metric_date", "campaign_id"], ["page_seq", "position"])
    return campaigns.select(*AD_COLUMNS).unionByName(f.select(*AD_COLUMNS))


def shopee_ads_rows(metrics: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Shopee rows of an ads load: records whose window lies in the range, summed; greatest name per key."""
    m = metrics
    if date_from is not None:
        m = m.filter(F.col("request_from") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        m = m.filter(F.col("request_to") <= F.lit(date_to).cast("date"))
    summed = sum_shopee_ads(m)
    return latest_per_key(summed, ["store", "metric_date", "campaign_id"], ["campaign_name"]).select(*AD_COLUMNS)
