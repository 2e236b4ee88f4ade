"""Link documents whose sets of word n-grams have a Jaccard similarity of at least a threshold, exactly.

Most documents share nothing, so all lie at distance 1 from each other and no pivot can tell them apart. The first
regions are therefore those of two n-grams that are neighbours in a fixed order. Where sets differ in ``a`` n-grams of
the one and ``b`` of the other, at most ``2a + b`` pairs of neighbours of the first are broken, so linked sets share
one of their first pairs; sets that are not alike hardly ever do. Within such a region distances do differ. There, two far pivots split the documents into their Voronoi
regions; documents near the border, by the triangle inequality, join both; and the regions split on until they are
small and every pair in them is compared.

Near copies share many first pairs, so their regions hold nearly the same documents. Regions with the same smallest
document become one, which leaves few of them to each document; that step is not repeated, so unrelated texts don't chain
together through the notices that they quote. A region that is too large for a task is joined in pairs of parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import bounded_sample, salted_join, texts, written
from starloom.llm.components import components
from starloom.llm.repeated_bytes import mixed
from starloom.llm.repeated_windows import rolling_hashes

PERCENT = 90
WORDS = 3
ORDER_SAMPLE = 4_000
LEAF = 48
# A region with more documents is joined in pairs of parts of about this many.
PART_ROWS = 3_000
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text; a shorter text is one n-gram."""
    found = text.encode().translate(LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    return np.unique(rolling_hashes(values, min(words, len(found))) >> np.uint64(2))


def ordered(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The n-grams with common ones last: any order serves, but rare ones make small regions."""
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        hashes = np.sort(hashes | ((common[at] == hashes).astype(np.uint64) << np.uint64(62)))
    return hashes


def neighbour_pairs(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the first pairs of neighbours; two sets of at least ``percent`` similarity (50 or more) share one."""
    count = 2 * (100 - percent) * len(hashes) // 100 + 1
    pairs = mixed(hashes[:-1][:count] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:][:count])
    return (pairs >> np.uint64(1)).view(np.int64)


class Region:
    """The sets of one region, joined recursively; ``groups`` holds the component of each."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray, percent: int) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        _, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(self.items.max() + 1, bool)
        self.groups, self.percent = groups.copy(), percent
        self.links: list[tuple[int, int]] = []

    def own(self, one: int) -> np.ndarray:
        return self.items[self.starts[one] : self.starts[one] + self.sizes[one]]

    def shared(self, one: int, items: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How many elements each of some sets, given one after another, shares with one set."""
        self.marked[self.own(one)] = True
        found = np.add.reduceat(self.marked[items], starts, dtype=np.int64)
        self.marked[self.own(one)] = False
        return found

    def gathered(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The elements of some sets one after another, and where each set starts."""
        return np.concatenate([self.own(r) for r in rows]), np.concatenate([[0], np.cumsum(self.sizes[rows])[:-1]])

    def compare(self, rows: np.ndarray) -> None:
        """Compare all pairs of different groups, joining the groups of linked ones."""
        items, starts = self.gathered(rows)
        for at, one in enumerate(rows[:-1]):
            others = rows[at + 1 :]
            if (self.groups[others] == self.groups[one]).all():
                continue
            shared = self.shared(one, items[starts[at + 1] :], starts[at + 1 :] - starts[at + 1])
            linked = 100 * shared >= self.percent * (self.sizes[others] + self.sizes[one] - shared)
            for other in others[linked]:
                if self.groups[other] != self.groups[one]:
                    self.links.append((one, other))
                    self.groups[self.groups == self.groups[other]] = self.groups[one]

    def join(self, rows: np.ndarray) -> None:
        if (self.groups[rows] == self.groups[rows[0]]).all():
            return
        if len(rows) > LEAF:
            reach = 1 - self.percent / 100 + 1e-9
            items, starts = self.gathered(rows)

            def distances(one: int) -> np.ndarray:
                shared = self.shared(one, items, starts)
                return 1 - shared / (self.sizes[rows] + self.sizes[one] - shared)

            to_first = distances(rows[np.argmax(distances(rows[0]))])
            to_second = distances(rows[np.argmax(to_first)])
            near = to_first <= to_second
            window = near | (to_first - to_second <= 2 * reach)
            # Worth it only if the two parts hold clearly fewer pairs than the whole.
            if window.sum() ** 2 + (~near).sum() ** 2 < 0.75 * len(rows) ** 2:
                self.join(rows[~near])
                self.join(rows[window])
                return
        self.compare(rows)


def join_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the linked documents of each region; ``members``: region, doc_id."""
    sizes = members.groupBy("region").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    cells = (
        members.join(sizes, "region")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("region", "doc_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )

    def link(region: pd.DataFrame) -> pd.DataFrame:
        ids = region["doc_id"].to_numpy()
        joined = Region(list(region["hashes"]), np.arange(len(ids)), percent)
        joined.join(np.arange(len(ids)))
        return pd.DataFrame([(ids[a], ids[b]) for a, b in joined.links], columns=["a", "b"], dtype="int64")

    return cells.join(sets, "doc_id").groupBy("region", "low", "high").applyInPandas(link, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Group documents that links connect; a link is a Jaccard similarity of at least ``percent`` hundredths.

    Texts are compared by their distinct runs of ``words`` words, A-Z in lower case; a shorter text is one run.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable.
    Null, empty and blank texts have no runs and link with nothing; an empty table gives no rows.
    """
    source = texts(docs)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"hash": np.concatenate([shingles(t, words) for t in batch["text"]] or [[]]).astype(np.int64)})

    often = bounded_sample(source, ORDER_SAMPLE).mapInPandas(runs, "hash long").groupBy("hash").count().where("count > 4")
    common = np.sort(np.array([r["hash"] for r in often.collect()], dtype=np.uint64))  # bounded, as the sample is

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ordered(shingles(t, words), common) for t in batch["text"]]
            firsts = [neighbour_pairs(s, percent) for s in sets]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "digest": digests, "firsts": firsts})

    # Computed twice, since the pairs take more room on disk than the texts' second reading costs.
    paired = source.mapInPandas(prefixes, "doc_id long, n_shingles long, digest binary, firsts array<long>")
    sized = written(paired.drop("firsts"), "set-sizes")
    # Equal sets are one from here on, under their smallest id.
    single = sized.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
    firsts = paired.where("digest is not null").withColumn("place", place).where("place = 1")
    # One shuffle and sort of the pairs gives each region's smallest document, its leader.
    leader = F.min("doc_id").over(Window.partitionBy("region").orderBy("doc_id"))
    entries = firsts.select("doc_id", F.explode("firsts").alias("region")).withColumn("leader", leader)
    followers = written(
        entries.where("leader < doc_id").select(F.col("leader").alias("region"), "doc_id").distinct(), "regions"
    )
    regions = followers.union(followers.select("region", "region").distinct())

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "hashes": [shingles(t, words).view(np.int64) for t in batch["text"]]})

    needed = regions.select("doc_id").distinct().hint("shuffle_hash")
    sets = written(
        source.join(needed, "doc_id", "left_semi").mapInPandas(whole, "doc_id long, hashes array<long>"), "sets"
    ).dropDuplicates(["doc_id"])

    links = join_regions(regions, sets, percent)
    final = components(links).select(F.col("node").alias("first_id"), "component")
    found = single.join(final, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component"))
    rows = sized.select("doc_id", "n_shingles", F.coalesce("digest", F.lit(b"")).alias("digest"))
    return salted_join(rows, found, ["digest"], "left", F.col("doc_id")).select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
