"""Inputs and joins that the corpus operators share.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator reads only the columns it names,
so further columns, whatever they are called, change nothing. Rows without an id are left out; a null text counts
as empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import fresh_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Keys that may hold a third of all rows are spread over this many join keys.
SALTS = 16


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` of every document with an id; null texts are empty."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back: computed once, safe to lose executors."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def salted_join(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, spread_by: Column) -> DataFrame:
    """Join many rows with a lookup that has one row per key, so that a hot key meets in ``SALTS`` tasks, not one.

    ``how`` is ``inner``, ``left`` or ``left_semi``; ``spread_by`` is a column of ``rows`` that varies within a key.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", salt).join(copies, [*keys, "_salt"], how).drop("_salt")


def id_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``block``: runs of neighbouring ids with about ``block_bytes`` of text each, numbered in id order."""
    total, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    blocks = max(1, min(rows, -(-(total or 0) // block_bytes)))
    if blocks == 1:
        return docs.withColumn("block", F.lit(0))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], max(10_000, 20 * blocks))).first()[0]
    bounds = np.unique(np.array(cuts, dtype=np.int64))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64)).astype(np.int32))

    return docs.withColumn("block", block_of("doc_id"))


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``key``, so that reruns choose alike; all of a smaller table."""
    total = df.count()
    bound = int((rows / max(total, rows)) * (1 << 32))
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 32)) < bound)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression (the last one is the intercept); labels may be probabilities."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    weights, mean, square = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        gradient = (logistic(x @ weights.astype(x.dtype)) - labels).astype(x.dtype) @ x / len(x) + penalty * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))
