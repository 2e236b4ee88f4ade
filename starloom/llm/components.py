"""Connected components of a graph of long ids, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest id reachable) for every id in the columns ``a`` and ``b`` of ``links``.

    Every node is linked in turn to the smallest of its neighbours: first its larger neighbours, then its smaller ones.
    The links end as stars around the smallest ids. Each step is written to the shared work folder.
    """
    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = state
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = written(small.where("a > b").distinct(), "links")
