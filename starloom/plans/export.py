"""Copy a star table to a relational database for BI tools, replacing the target table.

The write goes through Spark's JDBC sink in batches of 500 rows per insert
statement, from every partition in parallel; ``num_partitions`` caps the
number of concurrent connections the database sees. The target is replaced
(``overwrite``), so running the export twice leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 500


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = BATCH_ROWS,
    num_partitions: int | None = None,
) -> None:
    """Replace ``table`` at ``url`` with the rows of ``df``."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode("overwrite")
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back from the database (to check an export)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
