"""Mix the sources of a corpus to target weights, in shards that each hold a fair draw of every source.

Each source is dealt into blocks by a hash of the document id. A source's quota is the number of blocks its target
fills, a second pass over the source included. A tree over the output shards splits the quotas: every node draws its
left half's share from a multivariate hypergeometric distribution, so the shards' quotas add up exactly. Each shard
then owns its own run of every source's permuted blocks and orders its rows by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import WORD, written

MAX_PASSES = 2


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float = MAX_PASSES) -> list[float]:
    """Share ``total`` by weight, no share above ``most`` times its size; what a full source can't take goes to the rest."""
    shares = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), float(total)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] >= most * sizes[i]]
        for i in full or free:
            shares[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(shares[i] for i in full)
        free -= set(full)
    return shares


def shard_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int) -> np.ndarray:
    """Blocks of each source for one shard: walk from the root to its leaf; nodes draw by their own seed."""
    first, count, held = 0, shards, quotas.astype(np.int64)
    while count > 1:
        left = count // 2
        share = int(held.sum()) * left // count
        rng = np.random.default_rng([seed, first, count])
        drawn = rng.multivariate_hypergeometric(held, share, method="marginals") if held.sum() else held
        if shard < first + left:
            held, count = drawn, left
        else:
            held, first, count = held - drawn, first + left, count - left
    return held


def last_turns(turns: DataFrame, used: DataFrame) -> DataFrame:
    """Up to which ``turn`` the partly taken block of each source gives its documents: the one that reaches the target."""
    partly = used.where("part < 1").select("source", "block", "pass", (F.round("target") - F.col("before")).alias("room"))
    order = Window.partitionBy("source", "block", "pass").orderBy("turn")
    return (
        turns.join(F.broadcast(partly), ["source", "block"])
        .groupBy("source", "block", "pass", "room", "turn")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", F.sum("size").over(order) - F.col("size"))
        .where("before < room")
        .groupBy("source", "block", "pass")
        .agg(F.max("turn").alias("last"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    blocks: int = 1024,
    shards: int = 64,
    seed: int = 17,
    whole: bool = False,
) -> DataFrame:
    """Give every document its part in a mix of ``share`` times the corpus's words.

    Sources in code point order, null last, take ``weights`` in turn, repeated as needed. ``blocks`` is the number of
    pieces each source is dealt into. Returns the columns of ``docs`` and a struct column ``mix``: ``size`` (words),
    ``source_size``, ``target`` (words of its source in the mix), ``taken`` and ``draws``, an array with one entry for
    each pass that takes the document: ``shard``, ``position`` (sort key within the shard) and ``words``. The last
    block of a source is taken in part: each document in proportion or, if ``whole``, whole documents in the order of
    a hash of their ids until the target is reached. Null texts have size 0; an empty table gives no rows. Only one
    number per source reaches the driver.
    """
    spark = docs.sparkSession
    drawn = F.struct(
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), F.col("source").cast("string"))).alias("source"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).alias("block"),
    )
    sized = docs.where(F.col("doc_id").isNotNull()).select(F.struct("*").alias("_row"), drawn.alias("_in"))
    held = written(sized.groupBy("_in.source", "_in.block").agg(F.sum("_in.size").alias("words")), "mix-blocks")
    sums = held.groupBy("source").agg(F.sum("words").alias("size")).collect()
    sums = sorted(sums, key=lambda r: (r["source"] == "-", r["source"]))
    sizes = [r["size"] for r in sums]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(sums))], share * sum(sizes))
    sources = spark.createDataFrame(
        [(r["source"], r["size"], float(g), i) for i, (r, g) in enumerate(zip(sums, goals, strict=True))],
        "source string, source_size long, target double, number int",
    )
    # Blocks of every pass in one order per source; those that begin before the target belong to the mix.
    order = Window.partitionBy("source").orderBy("pass", "block")
    used = (
        held.where("words > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
        .withColumn("before", F.sum("words").over(order) - F.col("words"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .join(sources, "source")
        .withColumn("part", F.least(F.lit(1.0), (F.round("target") - F.col("before")) / F.col("words")))
        .where("part > 0")
    )
    if whole:
        turns = sized.select("_in.*", F.xxhash64("_row.doc_id", F.lit(seed + 2)).alias("turn"))
        used = used.join(last_turns(turns, used), ["source", "block", "pass"], "left")
    else:
        used = used.withColumn("last", F.lit(None).cast("long"))
    counts = {r["number"]: r["count"] for r in used.groupBy("number").count().collect()}
    quotas = np.array([counts.get(i, 0) for i in range(len(sums))], dtype=np.int64)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                own = shard_quotas(quotas, shards, int(shard), seed)
                yield pd.DataFrame({"number": np.arange(len(own)), "shard": shard, "quota": own})

    upto = F.sum("quota").over(Window.partitionBy("number").orderBy("shard"))
    owners = (
        spark.range(shards)
        .mapInPandas(deal, "number int, shard int, quota long")
        .withColumn("upto", upto)
        .where("quota > 0")
        .select("number", "shard", F.explode(F.expr("sequence(upto - quota, upto - 1)")).alias("rank"))
    )
    draws = (
        used.join(owners, ["number", "rank"])
        .groupBy("source", "block")
        .agg(F.sort_array(F.collect_list(F.struct("pass", "shard", "part", "last"))).alias("passes"))
    )
    rows = sized.withColumns({"source": F.col("_in.source"), "block": F.col("_in.block")})
    rows = rows.select(F.struct("_row", "_in").alias("_doc"), "source", "block")
    joined = rows.join(draws, ["source", "block"], "left").join(F.broadcast(sources), "source")
    size = F.col("_doc._in.size")
    turn = F.xxhash64("_doc._row.doc_id", F.lit(seed + 2))

    def given(p: Column) -> Column:
        if whole:
            return F.when(p["last"].isNull() | (turn <= p["last"]), size).otherwise(0)
        return F.round(size * p["part"]).cast("long")

    entries = F.transform(
        F.coalesce("passes", F.array().cast("array<struct<pass:int,shard:int,part:double,last:long>>")),
        lambda p: F.struct(
            p["shard"].alias("shard"),
            F.xxhash64(F.col("_doc._row.doc_id"), p["pass"], F.lit(seed + 1)).alias("position"),
            given(p).alias("words"),
        ),
    )
    mix = F.struct(
        size.alias("size"),
        "source_size",
        "target",
        F.aggregate(entries, F.lit(0).cast("long"), lambda a, e: a + e["words"]).alias("taken"),
        entries.alias("draws"),
    )
    return joined.select(F.col("_doc._row").alias("_row"), mix.alias("mix")).select("_row.*", "mix")


def mixed_documents(docs: DataFrame, **settings: object) -> DataFrame:
    """The mix itself: the rows of ``docs`` once per pass that takes them, in their shards' shuffled order.

    Every text is whole, so a source may exceed its target by a part of one document. Documents without words are left out.
    """
    return (
        mix_sources(docs, whole=True, **settings)
        .withColumn("draw", F.explode("mix.draws"))
        .where("draw.words > 0")
        .repartition(F.col("draw.shard"))
        .sortWithinPartitions("draw.shard", "draw.position")
        .select(*docs.columns)
    )
