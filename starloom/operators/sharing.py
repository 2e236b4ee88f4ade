"""Split an amount among the rows of a group, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.schemas import MONEY


def cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("decimal(38,0)")


def share_out(rows: DataFrame, amount: str, weight: Column, name: str, group: list[str], order: list[Column]) -> DataFrame:
    """Add ``name``: each row's share of ``amount``, which is equal on all rows of a group.

    Shares follow the whole-number ``weight`` (which must not add up to 0) and are rounded half away from zero to cents.
    What rounding leaves over goes to the first row by ``order``, so a group's shares add up to the amount exactly.
    """
    every = Window.partitionBy(*group)
    rows = rows.withColumn("_weight", weight.cast("decimal(38,0)")).withColumns(
        {
            "_whole": F.sum("_weight").over(every).cast("decimal(38,0)"),
            "_first": F.row_number().over(every.orderBy(*order)) == 1,
            "_share": (cents(amount) * F.col("_weight")).cast("decimal(38,0)"),
        }
    )
    rounded = F.expr("sign(_share) * ((2 * abs(_share) + _whole) div (2 * _whole))").cast("decimal(18,0)")
    rows = rows.withColumn("_share", (rounded / 100).cast(MONEY))
    rest = F.when(F.col("_first"), F.col(amount) - F.sum("_share").over(every)).otherwise(F.lit(0))
    return rows.withColumn(name, (F.col("_share") + rest).cast(MONEY)).drop("_weight", "_whole", "_first", "_share")
