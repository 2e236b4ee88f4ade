"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Each tree halves a sample of the vectors again and again by hyperplanes between two of them. The trees are small and
go to every task; each vector falls into one leaf per tree. A query searches all trees through one priority queue,
which always opens the branch whose hyperplanes it misses by least, until it has visited enough leaves. Vectors in
those leaves are compared exactly.

Inner products are not distances, so vectors get one more component that brings all to the same length; queries get a
zero there. Nearest by angle is then nearest by inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import bounded_sample, salted_join, written

TREES = 4
LEAVES = 32  # per tree
# Leaves visited, in all trees together, as a share of one tree's leaves. Vectors without clusters need this many.
VISITED = 1.25
SAMPLE_ROWS = 20_000
NEIGHBOURS = 20
# A leaf with more vectors is compared in parts of about this many.
PART_ROWS = 4096


class Tree:
    """Hyperplanes of one tree: node ``i`` sends a vector to ``left[i]`` or ``right[i]``; negative numbers are leaves."""

    def __init__(self, points: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> None:
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.left: list[int] = []
        self.right: list[int] = []
        self.leaves = 0
        self.root = self.split(points, np.arange(len(points)), leaf_rows, rng)
        self.planes = np.array(self.normals).reshape(-1, points.shape[1])

    def split(self, points: np.ndarray, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            for _ in range(5):
                one, other = points[rng.choice(rows, 2, replace=False)]
                sides = points[rows] @ (one - other)
                middle = float(np.median(sides))
                if 0 < (sides > middle).sum() < len(rows):
                    node = len(self.normals)
                    self.normals.append((one - other) / np.linalg.norm(one - other))
                    self.offsets.append(middle / float(np.linalg.norm(one - other)))
                    self.left.append(0)
                    self.right.append(0)
                    self.left[node] = self.split(points, rows[sides <= middle], leaf_rows, rng)
                    self.right[node] = self.split(points, rows[sides > middle], leaf_rows, rng)
                    return node
        self.leaves += 1
        return -self.leaves

    def margins(self, points: np.ndarray) -> np.ndarray:
        return points @ self.planes.T - np.array(self.offsets)

    def leaf_of(self, margins: np.ndarray) -> int:
        node = self.root
        while node >= 0:
            node = self.right[node] if margins[node] > 0 else self.left[node]
        return -node - 1


def visited_leaves(trees: list[Tree], margins: list[np.ndarray], count: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs that one query visits: all trees share a queue ordered by the largest miss so far."""
    queue = [(0.0, number, tree.root) for number, tree in enumerate(trees)]
    found = []
    while queue and len(found) < count:
        miss, number, node = heapq.heappop(queue)
        while node >= 0:
            tree, margin = trees[number], float(margins[number][node])
            near, far = (tree.right[node], tree.left[node]) if margin > 0 else (tree.left[node], tree.right[node])
            heapq.heappush(queue, (max(miss, abs(margin)), number, far))
            node = near
        found.append((number, -node - 1))
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose vector is whole, finite and not zero."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.where("vec_id is not null and embedding is not null")
        .select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"))
        .where(~bad & F.exists("vector", lambda x: x != 0))
    )


def nearest(
    vectors: DataFrame,
    every: int = 20,
    neighbours: int = NEIGHBOURS,
    trees: int = TREES,
    visited: float = VISITED,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 7,
) -> DataFrame:
    """The ``neighbours`` nearest vectors of each query: rows whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the inner product in double precision; ties go to the smaller id. Vectors that are null, zero, or
    hold null or non-finite components take no part; rows repeated whole count once. The trees are fitted on about
    ``sample_rows`` vectors; every vector is indexed. Equal vectors are searched and compared once.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    rows = usable(vectors).withColumn("key", F.xxhash64("vector"))
    most = neighbours + 1  # a query finds itself among its nearest
    # Of equal vectors only the smallest ids can be among the nearest. Two steps, as one vector may fill many rows.
    smallest = F.slice(F.array_sort(F.collect_set("vec_id")), 1, most).alias("ids")
    asked = F.max(F.col("vec_id") % every == 0).alias("asked")
    parts = rows.groupBy("key", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(256)).alias("part")).agg(smallest, asked)
    merged = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, most).alias("ids")
    index = written(parts.groupBy("key", "vector").agg(merged, F.max("asked").alias("asked")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = index.agg(F.count("*"), F.max(square)).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)

    def lifted(values: pd.Series) -> np.ndarray:
        points = np.stack(values)
        return np.hstack([points, np.sqrt(np.maximum(0, longest - (points**2).sum(axis=1)))[:, None]])

    sample = lifted(bounded_sample(index, sample_rows, "key").select("vector").toPandas()["vector"])
    rng = np.random.default_rng(seed)
    forest = [Tree(sample, max(8, len(sample) // LEAVES), rng) for _ in range(trees)]
    visits = math.ceil(visited * max(tree.leaves for tree in forest))
    pieces = max(1, count // (min(LEAVES, max(1, len(sample) // 8)) * PART_ROWS))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = lifted(batch["vector"])
            for number, tree in enumerate(forest):
                leaves = [tree.leaf_of(m) for m in tree.margins(points)]
                yield batch.assign(tree=number, leaf=leaves, part=batch["key"] % pieces)[["tree", "leaf", "part", "ids", "vector"]]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["vector"])
            flat = np.hstack([points, np.zeros((len(points), 1))])
            margins = [tree.margins(flat) for tree in forest]
            for i, (key, vector) in enumerate(zip(batch["key"], batch["vector"], strict=True)):
                found = visited_leaves(forest, [m[i] for m in margins], visits)
                visit = pd.DataFrame([(t, leaf, p) for t, leaf in found for p in range(pieces)], columns=["tree", "leaf", "part"])
                yield visit.assign(key=key, query=[vector] * len(visit))

    def compare(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out, nearest_rows = [], []
        if len(queries) and len(held):
            points, ids = np.stack(held["vector"]), held["ids"].tolist()
            asked = np.stack(queries["query"])
            for start in range(0, len(asked), 256):
                products = asked[start : start + 256] @ points.T
                if len(points) > most:
                    nearest_rows.append(np.argpartition(-products, most - 1, axis=1)[:, :most])
                else:
                    nearest_rows.append(np.tile(np.arange(len(points)), (len(products), 1)))
            for key, query, best in zip(queries["key"], asked, np.concatenate(nearest_rows), strict=True):
                scores = (points[best] * query).sum(axis=1)  # the same sum whatever else is in the leaf
                pairs = sorted((-score, v) for score, i in zip(scores.tolist(), best, strict=True) for v in ids[i])
                out += [(key, v, -score) for score, v in pairs[:most]]
        return pd.DataFrame(out, columns=["key", "vec_id", "score"])

    leaf = ["tree", "leaf", "part"]
    places = "tree int, leaf int, part long"
    indexed = index.select("key", "ids", "vector").mapInPandas(assign, f"{places}, ids array<long>, vector array<double>")
    queries = index.where("asked").select("key", "vector")
    visited = queries.mapInPandas(search, f"{places}, key long, query array<double>")
    found = visited.groupBy(*leaf).cogroup(indexed.groupBy(*leaf)).applyInPandas(compare, "key long, vec_id long, score double")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    best = (
        found.distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= most)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    )
    asking = rows.where(F.col("vec_id") % every == 0).select("key", F.col("vec_id").alias("query_id")).distinct()
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, neighbours)
    return (
        salted_join(asking, best, ["key"], "inner", F.col("query_id"))
        .select("query_id", F.posexplode(others).alias("position", "other"))
        .select("query_id", (F.col("position") + 1).alias("rank"), "other.vec_id", "other.score")
    )
