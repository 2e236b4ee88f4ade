"""Reports for pricing and purchasing: product margins and net profit, fee and campaign breakdowns, demand, kits, lost SKUs."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from starloom.functions import normalize_sku, utc_month
from starloom.operators import products as prod
from starloom.operators.ads import CONSOLIDATED_ID
from starloom.operators.sharing import cents, share_out
from starloom.plans.ads_jobs import ad_metrics_view
from starloom.plans.order_facts import order_facts, sold_lines
from starloom.plans.order_jobs import listings_view
from starloom.plans.report_jobs import line_profits, listing_costs, monthly_overheads
from starloom.schemas import MONEY
from starloom.session import ensure_utc, written
from starloom.sources.ads import SHOPEE_PREFIX
from starloom.sources.landed import Landed

LISTING = ["store", "channel_id", "listing_id"]
FORECAST_FROM = "2026-04-01"
FORECAST_MONTHS = 3
# Months before the forecast whose sales, seen from the months before them, teach the forecast its weights.
TAUGHT_MONTHS = 6
LEAST_SIMILARITY = 0.5


def _landed(spark: SparkSession, tables_dir: str) -> Landed:
    ensure_utc(spark)
    return Landed(spark, tables_dir)


def fee_ledger_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, channel, month and fee category: the fees' sum and its share of the month's sales.

    Fees count in the month of their own date, sales in that of the order's creation (UTC). Orders are read once: each
    gives one entry for its sales and one per fee.
    """
    entry = f"struct<month: date, category: string, amount: {MONEY}, sales: {MONEY}, n_fees: int>"
    sales = F.struct(utc_month("created_at"), F.lit(None).cast("string"), F.lit(0), "buyer_paid", F.lit(0)).cast(entry)
    fees = F.transform(
        "fee_list", lambda f: F.struct(F.trunc("fee_date", "MM"), f["category"], f["amount"], F.lit(0), F.lit(1)).cast(entry)
    )
    group = ["store", "channel_id", "month"]
    entries = order_facts(_landed(spark, tables_dir)).select("store", "channel_id", F.inline(F.concat(F.array(sales), fees)))
    summed = (
        entries.where("month is not null")
        .groupBy(*group, "category")
        .agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("amount", "sales")], F.sum("n_fees").alias("n_fees"))
    )
    whole = summed.withColumn("sales", F.sum("sales").over(Window.partitionBy(*group)).cast(MONEY)).where("n_fees > 0")
    share = F.when(F.col("sales") != 0, F.col("amount").cast("double") / F.col("sales").cast("double"))
    return whole.select(*group, "category", "amount", "sales", share.alias("share"))


def campaign_daily_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, campaign and day: ad cost, revenue and return on ad spend; rows for a whole account are marked."""
    channel = F.when(F.col("campaign_id").startswith(SHOPEE_PREFIX), 2).otherwise(1)
    roas = F.when(F.col("cost") != 0, F.col("revenue").cast("double") / F.col("cost").cast("double"))
    return ad_metrics_view(_landed(spark, tables_dir)).select(
        "store", "metric_date", "campaign_id", channel.alias("channel_id"), "campaign_name",
        F.coalesce(F.col("campaign_id") == CONSOLIDATED_ID, F.lit(False)).alias("is_account_total"),
        "cost", "revenue", roas.alias("roas"),
    )


def monthly_product_sales(L: Landed, before: str | None = None) -> DataFrame:
    """Units and revenue per store, product and month of creation, each line at its own price, with the unit cost.

    Lines are summed per listing and month before they meet the listings, so a best-seller is a few rows by then.
    ``before`` limits the orders to those created earlier.
    """
    lines = sold_lines(L).where("created_at is not null").withColumn("month", utc_month("created_at"))
    if before:
        lines = lines.where(F.col("month") < F.to_date(F.lit(before)))
    sold = lines.groupBy(*LISTING, "month").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")
    )
    products = listing_costs(L).where("unit_cost is not null").withColumnRenamed("product_sku", "product_id")
    return sold.join(products, LISTING).groupBy("store", "product_id", "month").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"), F.max("unit_cost").alias("unit_cost")
    )


def product_margin_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, product and month: units, revenue, and the margin left after today's product cost."""
    cost = (F.col("units") * F.col("unit_cost")).cast(MONEY)
    return monthly_product_sales(_landed(spark, tables_dir)).select(
        "store", "product_id", "month", "units", "revenue", cost.alias("product_cost"),
        (F.col("revenue") - cost).cast(MONEY).alias("margin"),
    )


def product_net_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, month and product: sales less fees, product cost and a share of advertising and operating costs.

    A store's costs of a month are split by revenue, to the cent. Lines without a product, and the costs of months
    without revenue, belong to the product ''.
    """
    L = _landed(spark, tables_dir)
    key, month = ["store", "month", "product_id"], ["store", "month"]
    names = ("revenue", "fees", "product_cost", "ad_cost", "operating_costs")
    product = F.when(F.col("unit_cost").isNotNull(), F.col("product_sku")).otherwise("")
    lines = line_profits(L).where("created_at is not null").select(
        "store", utc_month("created_at").alias("month"), product.alias("product_id"),
        "revenue", F.col("fee_share").alias("fees"), "product_cost", F.lit(1).alias("n_lines"),
    )
    overheads = monthly_overheads(L).withColumn("product_id", F.lit(""))
    rows = lines.unionByName(overheads, allowMissingColumns=True).groupBy(*key).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast(MONEY).alias(n) for n in names], F.sum("n_lines").alias("n_lines")
    )
    every = Window.partitionBy(*month)
    for cost in ("ad_cost", "operating_costs"):
        rows = rows.withColumn(cost, F.sum(cost).over(every).cast(MONEY))
    unsold = F.sum("revenue").over(every) == 0
    # A month without revenue needs a row that takes its costs; the overheads' own row is it.
    weight = F.when(unsold, (F.col("product_id") == "").cast("int")).otherwise(cents("revenue"))
    rows = rows.withColumn("weight", weight)
    whole_weight = F.sum("weight").over(every) != 0
    rows = rows.withColumn("weight", F.when(whole_weight, F.col("weight")).otherwise(1))
    for cost, share in (("ad_cost", "ad_share"), ("operating_costs", "operating_share")):
        rows = share_out(rows, cost, F.col("weight"), share, month, [F.desc("weight"), F.asc("product_id")])
    left = F.col("revenue") - F.col("fees") - F.col("product_cost") - F.col("ad_share") - F.col("operating_share")
    return rows.where("n_lines > 0 or ad_share != 0 or operating_share != 0").select(
        *key, "revenue", "fees", "product_cost", "ad_share", "operating_share", left.cast(MONEY).alias("net_profit")
    )


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same order, with how much more often they meet than by chance (``lift``).

    Equal baskets are counted first, so that pairs are formed once per different basket and not once per order.
    """
    L = _landed(spark, tables_dir)
    products = prod.valid_product_skus(listings_view(L)).select(*LISTING, "product_sku")
    lines = sold_lines(L).select(*LISTING, "order_id").distinct()
    baskets = (
        lines.join(products, LISTING)
        .groupBy("store", "channel_id", "order_id")
        .agg(F.array_sort(F.collect_set("product_sku")).alias("products"))
        .groupBy("store", "products")
        .agg(F.count("*").alias("n"))
    )
    totals = baskets.groupBy("store").agg(F.sum("n").alias("n_orders"))
    single = baskets.select("store", F.explode("products").alias("product"), "n").groupBy("store", "product").agg(F.sum("n").alias("n"))
    pairs = (
        baskets.where(F.size("products") > 1)
        .select("store", "n", "products", F.posexplode("products").alias("at", "product_a"))
        .select("store", "n", "product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
        .groupBy("store", "product_a", "product_b")
        .agg(F.sum("n").alias("n_together"))
    )
    for side in "ab":
        pairs = pairs.join(single.select("store", F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), ["store", f"product_{side}"])
    lift = F.col("n_together").cast("double") * F.col("n_orders") / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(totals, "store").select("store", "product_a", "product_b", "n_together", "n_a", "n_b", lift.alias("lift"))


def past_sales(series: Column, known: Column) -> list[Column]:
    """What a forecast looks at: mean monthly units of the last 3, 6 and 12 months and of all ``known`` first months."""
    def mean(count: Column) -> Column:
        last = F.slice(series, known - count + 1, count)
        return F.aggregate(last, F.lit(0.0), lambda total, units: total + units) / count

    return [mean(F.least(F.lit(n), known)) for n in (3, 6, 12)] + [mean(known)]


def demand_forecast(spark: SparkSession, tables_dir: str, as_of: str = FORECAST_FROM) -> DataFrame:
    """Expected units of every product sold before ``as_of`` (the first day of a month), for it and the next two months.

    A forecast is a weighted sum of the product's mean sales over several spans. The weights are fitted by least
    squares on the last months before ``as_of``, each seen from the months before it; Spark sums the equations over all
    products, and only those few sums reach the driver. No sale from ``as_of`` on is read. The monthly units are written
    once, since the first month, the weights and the forecasts are all taken from them.
    """
    sales = monthly_product_sales(_landed(spark, tables_dir), before=as_of)
    units = written(sales.select("store", "product_id", "month", "units"), "monthly-units")
    first = units.agg(F.min("month")).first()[0]
    columns = "store string, product_id string, month date, units_forecast double"
    if first is None:
        return spark.createDataFrame([], columns)
    end = pd.Timestamp(as_of)
    months = (end.year - first.year) * 12 + end.month - first.month
    at = F.months_between("month", F.lit(first)).cast("int")
    sold = units.groupBy("store", "product_id").agg(F.map_from_entries(F.collect_list(F.struct(at, "units"))).alias("sold"))
    every = F.sequence(F.lit(0), F.lit(months - 1))
    series = sold.select(
        "store", "product_id", F.transform(every, lambda m: F.coalesce(F.col("sold")[m], F.lit(0)).cast("double")).alias("series")
    )
    # The weights serve all three months, so each taught month is seen from one to three months before.
    taught = [
        (target, target - ahead)
        for target in range(max(1, months - TAUGHT_MONTHS), months)
        for ahead in range(FORECAST_MONTHS)
        if target - ahead > 0
    ]
    weights = np.array([1.0, 0.0, 0.0, 0.0])
    if taught:
        pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(k).alias("known")) for t, k in taught])
        seen = series.select("series", F.explode(pairs).alias("case"))
        examples = seen.select(
            F.array(*past_sales(F.col("series"), F.col("case.known"))).alias("x"), F.col("series")[F.col("case.target")].alias("y")
        ).where("x[3] > 0")
        size = len(weights)
        products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(size)]
        sums = examples.agg(*products, *[F.sum(F.col("x")[i] * F.col("y")) for i in range(size)]).first()
        if sums[0] is not None:
            left, right = np.array(sums[: size * size]).reshape(size, size), np.array(sums[size * size :])
            # A slight pull towards equal weights settles spans that say the same.
            pull = 1e-3 * np.trace(left) / size
            weights = np.linalg.solve(left + pull * np.eye(size), right + pull / size)
    expected = sum((F.lit(float(w)) * x for w, x in zip(weights, past_sales(F.col("series"), F.lit(months)), strict=True)), F.lit(0.0))
    ahead = F.expr(f"sequence(date '{end.date()}', add_months(date '{end.date()}', {FORECAST_MONTHS - 1}), interval 1 month)")
    return series.select("store", "product_id", F.explode(ahead).alias("month"), F.greatest(F.lit(0.0), expected).alias("units_forecast"))


@F.pandas_udf(ArrayType(StringType()))
def title_words(titles: pd.Series) -> pd.Series:
    """The different words of each title, sorted, in lower case and without accents."""

    def words(title: str | None) -> list[str]:
        plain = regex.sub(r"\p{M}+", "", unicodedata.normalize("NFD", (title or "").lower()))
        return sorted(set(regex.findall(r"[\p{L}\p{Nd}]+", plain)))

    return titles.map(words)


def similar_word_sets(sets: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of an ``asked`` and a ``known`` word set of one store whose common words are at least ``least`` of all words.

    Words are ordered from rare to common. Two sets that are alike enough share a word among the first few of both, so
    only sets that meet there are compared, each pair at the rarest word that it shares.
    """
    entries = sets.select("store", "words", "asked", "known", F.explode("words").alias("word"))
    often = entries.groupBy("store", "word").agg(F.count("*").alias("n"))
    ranked = entries.join(often, ["store", "word"]).groupBy("store", "words", "asked", "known").agg(
        F.sort_array(F.collect_list(F.struct("n", "word"))).alias("ranked")
    )
    first = F.slice("ranked", 1, (F.size("words") - F.ceil(F.size("words") * F.lit(least)) + 1).cast("int"))
    heads = ranked.withColumn("head", F.transform(first, lambda r: r["word"])).withColumn("word", F.explode("head"))

    def side(name: str) -> DataFrame:
        return heads.where(name).select("store", "word", F.col("words").alias(f"{name}_words"), F.col("head").alias(f"{name}_head"))

    n_asked, n_known = F.size("asked_words"), F.size("known_words")
    pairs = (
        side("asked").join(side("known"), ["store", "word"])
        .where((n_asked >= n_known * F.lit(least)) & (n_known >= n_asked * F.lit(least)))
        .where(F.array_intersect("asked_head", "known_head")[0] == F.col("word"))
    )
    shared = F.size(F.array_intersect("asked_words", "known_words"))
    similarity = shared / (n_asked + n_known - shared)
    return pairs.select("store", "asked_words", "known_words", similarity.alias("similarity")).where(F.col("similarity") >= least)


def suggest_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listing without a usable SKU: the product of the same store with the most similar title, if any is close.

    Titles are compared by their different words; equal word sets are compared once, whatever the number of listings.
    Of equally similar products the first by code points is suggested, and ``n_equal`` says how many there are. Nothing is
    more similar than equal words, so only sets of words that no product has are compared with others.
    """
    L = _landed(spark, tables_dir)
    sku = normalize_sku("sku")
    listings = listings_view(L).select(
        *LISTING, "title", sku.alias("product_id"), ((sku != "") & (F.lower(sku) != "nan")).alias("known"), title_words("title").alias("words")
    )
    listings = written(listings.withColumn("known", F.coalesce("known", F.lit(False))), "listing-words")
    sets = listings.where(F.size("words") > 0).groupBy("store", "words").agg(
        F.max("known").alias("known"), F.max(~F.col("known")).alias("asked")
    )
    equal = sets.where("asked and known").select(
        "store", F.col("words").alias("asked_words"), F.col("words").alias("known_words"), F.lit(1.0).alias("similarity")
    )
    pairs = similar_word_sets(sets.withColumn("asked", F.expr("asked and not known"))).unionByName(equal)
    best = F.max("similarity").over(Window.partitionBy("store", "asked_words"))
    nearest = pairs.withColumn("best", best).where("similarity = best")
    products = listings.where("known").select("store", F.col("words").alias("known_words"), "product_id").distinct()
    found = nearest.join(products, ["store", "known_words"]).groupBy("store", F.col("asked_words").alias("words")).agg(
        F.min("product_id").alias("product_id"), F.max("similarity").alias("similarity"), F.count_distinct("product_id").alias("n_equal")
    )
    units = sold_lines(L).groupBy(*LISTING).agg(F.sum("quantity").alias("units"))
    return listings.where("not known").drop("product_id").join(units, LISTING, "left").join(found, ["store", "words"], "left").select(
        *LISTING, "title", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "product_id", "similarity",
        F.coalesce("n_equal", F.lit(0)).cast("bigint").alias("n_equal"),
    )
