"""Keep one row per key: the last arrival, or the greatest by some ordering.

Each is ``row_number() over (partition by key order by ... desc) = 1``. Spark
plans the rank filter with a partial ``WindowGroupLimit`` before the shuffle,
so a hot key (one buyer, the unknown buyer 0) is cut to one row per input
partition before it moves, the same map-side reduction an aggregate gets.
``dropDuplicates`` is never used: its survivor is arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _order(c: Column | str, ascending: bool) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_first() if ascending else c.desc_nulls_last()


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    ascending: Sequence[bool] | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest by ``order_by`` (nulls lose)."""
    asc = ascending or [False] * len(order_by)
    w = Window.partitionBy(*keys).orderBy(*[_order(c, a) for c, a in zip(order_by, asc)])
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def distinct_slots(df: DataFrame, slot: Sequence[str] = ("store", "page_seq", "position")) -> DataFrame:
    """Exact copies of one page slot count once (copies are equal in every column)."""
    return latest_per_key(df, list(slot), ["landed_at"])
