"""Calendar generators over ``(store, start, end)`` rows: days, 15-day windows, months.

Each row expands with ``sequence`` inside its own task; the number of rows a
range yields is bounded by its length, not by the data. Reversed or null
ranges yield nothing (``sequence`` would count down or fail otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_DAYS = 15
WINDOW_SECONDS = WINDOW_DAYS * 86_400


def day_spine(ranges: DataFrame) -> DataFrame:
    """One row per store and day, both ends included."""
    ok = ranges.filter(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") <= F.col("end")))
    return ok.select("store", F.explode(F.sequence(F.col("start"), F.col("end"))).alias("day"))


def forward_windows(ranges: DataFrame) -> DataFrame:
    """15-day epoch windows anchored at the start, the last clipped; ``start >= end`` gives (start, end)."""
    s, e = F.col("start"), F.col("end")
    starts = F.when(
        s < e, F.sequence(s, e - F.lit(1), F.lit(WINDOW_SECONDS).cast("bigint"))
    ).otherwise(F.array(s))
    ok = ranges.filter(s.isNotNull() & e.isNotNull())
    return ok.select("store", "end", F.explode(starts).alias("window_from")).select(
        "store",
        "window_from",
        F.when(F.col("window_from") < F.col("end"), F.least(F.col("window_from") + WINDOW_SECONDS, F.col("end")))
        .otherwise(F.col("end"))
        .alias("window_to"),
    )


def backward_windows(ranges: DataFrame) -> DataFrame:
    """Disjoint inclusive 15-day windows anchored at the end, the earliest clipped; numbered from the earliest."""
    s, e = F.col("start"), F.col("end")
    ok = ranges.filter(s.isNotNull() & e.isNotNull() & (s <= e))
    ends = F.sequence(e, s, F.expr(f"INTERVAL -{WINDOW_DAYS} DAYS"))
    return ok.select("store", "start", F.posexplode(ends).alias("pos", "window_to"), F.size(ends).alias("n")).select(
        "store",
        (F.col("n") - F.col("pos")).cast("int").alias("window_no"),
        F.greatest(F.col("start"), F.date_sub("window_to", WINDOW_DAYS - 1)).alias("window_from"),
        "window_to",
    )


def month_spine(ranges: DataFrame) -> DataFrame:
    """First day of every month each range touches, as a date and as ``yyyy-MM-01`` text."""
    s, e = F.col("start"), F.col("end")
    ok = ranges.filter(s.isNotNull() & e.isNotNull() & (s <= e))
    months = F.sequence(F.trunc(s, "MM"), F.trunc(e, "MM"), F.expr("INTERVAL 1 MONTH"))
    return ok.select("store", F.explode(months).alias("month_start")).select(
        "store", "month_start", F.date_format("month_start", "yyyy-MM-dd").alias("period_key")
    )
