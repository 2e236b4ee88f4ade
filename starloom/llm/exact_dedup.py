"""Exact duplicates by counting quotient filters, with byte verification of what they find.

A 64-bit fingerprint splits into a quotient (its high bits) and a remainder. Each partition builds one counting
quotient filter: its fingerprints in order, each with a count. Filters are cut into slices by quotient, and slices
of all partitions merge without loss by their sorted remainders, adding the counts. Only documents whose fingerprint
counts above one have their bytes compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import WHITE_SPACE, salted_join, texts

SLICE_BITS = 10


def counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with their counts added up."""
    distinct, where = np.unique(fingerprints, return_inverse=True)
    return distinct, np.bincount(where, weights=counts, minlength=len(distinct)).astype(np.int64)


def partition_filter(slice_bits: int):
    """One partition's filter as rows of (slice, remainders in order, counts)."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [b["fingerprint"].to_numpy(np.int64).view(np.uint64) for b in batches]
        if not seen:
            return
        values = np.concatenate(seen)
        distinct, counts = counted(values, np.ones(len(values)))
        quotients = (distinct >> np.uint64(64 - slice_bits)).astype(np.int64)
        remainders = (distinct & np.uint64((1 << (64 - slice_bits)) - 1)).astype(np.int64)
        present, starts = np.unique(quotients, return_index=True)
        yield pd.DataFrame(
            {
                "slice": present,
                "remainders": np.split(remainders, starts[1:]) if len(present) else [],
                "counts": np.split(counts, starts[1:]) if len(present) else [],
            }
        )

    return build


def merge_slices(slice_bits: int):
    """Merge one slice of all partitions' filters; return the fingerprints that occur more than once."""

    def merge(slices: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = counted(np.concatenate(list(slices["remainders"])), np.concatenate(list(slices["counts"])))
        repeated = remainders[counts > 1].astype(np.uint64)
        quotient = np.uint64(int(slices["slice"].iloc[0]))
        return pd.DataFrame({"fingerprint": (repeated | (quotient << np.uint64(64 - slice_bits))).view(np.int64)})

    return merge


def repeated_fingerprints(rows: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """Values of the long column ``fingerprint`` that occur more than once, one row each."""
    filters = rows.select("fingerprint").mapInPandas(
        partition_filter(slice_bits), "slice long, remainders array<long>, counts array<long>"
    )
    return filters.groupBy("slice").applyInPandas(merge_slices(slice_bits), "fingerprint long")


def exact_duplicates(docs: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """Group documents whose texts are equal once runs of white space count as one space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text. Null and empty texts form one group; a repeated id counts once per
    row; an empty table gives no rows.
    """
    normal = texts(docs).select("doc_id", F.regexp_replace("text", WHITE_SPACE, " ").alias("text"))
    keyed = normal.withColumn("fingerprint", F.xxhash64("text"))
    repeated = repeated_fingerprints(keyed, slice_bits)
    # The texts themselves are the grouping key: equal fingerprints of different texts stay apart.
    groups = (
        salted_join(keyed, repeated.hint("shuffle_hash"), ["fingerprint"], "left_semi", F.col("doc_id"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = normal.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return salted_join(rows, groups, ["text_sha256"], "left", F.col("doc_id")).select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
