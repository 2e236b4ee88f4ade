"""Remove every byte covered by a long string that also stands somewhere else, as UTF-8 bytes.

Comparing all strings of 200 bytes would move eight bytes for each byte of text. So every string is first known by its
anchor: the smallest hash of the shorter strings in it. Equal strings have equal anchors, and neighbouring strings
mostly share theirs, in runs. A first exchange counts the runs of every anchor: equal runs repeat as a whole, and an
anchor with one run has no partner. Only where the runs of an anchor differ, next to an edit or the end of a passage,
are their strings then compared one by one.

Blocks of documents exchange distinct hashes in slices and get back one bit for each, so that a passage in a third of
all documents is one entry per block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starloom.llm.common import id_blocks, texts, written
from starloom.llm.repeated_windows import slice_starts

LENGTH = 200
BLOCK_BYTES = 8_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BYTE_VALUES = np.random.default_rng(12).integers(1, 2**63, 256).astype(np.uint64)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse; kept, as every text needs them."""
    if len(_POWERS[0]) < count:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(2 * count, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes evenly, one to one."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


class ByteStrings:
    """Hashes of the strings of ``length`` bytes in one text, and their runs by anchor."""

    def __init__(self, text: str, length: int) -> None:
        self.data = text.encode()
        self.count = max(0, len(self.data) - length + 1)
        self.length, self.short = length, length * 3 // 5
        self.anchors = self.runs = self.sums = self.up = np.empty(0, np.uint64)
        self.sizes, self.inner = np.empty(0, np.int64), np.empty(0, bool)
        if not self.count:
            return
        self.up, down = powers(len(self.data) + 1)
        values = BYTE_VALUES[np.frombuffer(self.data, np.uint8)] * down[: len(self.data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        shorts = self.hashes(np.arange(len(self.data) - self.short + 1), self.short)
        width = length - self.short + 1
        least = sliding_least(shorts, width)
        firsts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        self.sizes = np.diff(np.append(firsts, self.count))
        anchors = least[firsts]
        self.anchors = mixed(anchors)  # smallest hashes lie close together; slices by range need them spread
        self.runs = self.hashes(firsts, self.sizes + length - 1)
        # A run may hold its anchor twice, and then equal strings too.
        places = np.add.reduceat(shorts[: self.count] == least, firsts)
        tail = np.array([np.count_nonzero(shorts[e : e + width - 1] == a) for e, a in zip(firsts + self.sizes, anchors, strict=True)])
        self.inner = places + tail > 1

    def hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        found = (self.sums[starts + length] - self.sums[starts]) * self.up[starts] + np.uint64(1) * np.asarray(length, np.uint64)
        return mixed(found)

    def strings(self, runs: np.ndarray) -> np.ndarray:
        """Starts of all strings in the marked runs."""
        return np.flatnonzero(np.repeat(runs, self.sizes))


class Block:
    """The texts of one block, with the distinct runs among all of them in order of anchor and run."""

    def __init__(self, block: pd.DataFrame, length: int) -> None:
        self.texts = [ByteStrings(text, length) for text in block["text"]]
        anchors, runs = (np.concatenate([getattr(t, name) for t in self.texts]) for name in ("anchors", "runs"))
        order = np.lexsort((runs, anchors))
        self.new = changes(anchors[order], runs[order])
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(self.new) - 1
        self.first = np.zeros(len(order), bool)
        self.first[order[self.new]] = True  # sorting is stable: the first place of each distinct run
        self.anchors = anchors[order][self.new]
        self.runs = runs[order][self.new] & ~np.uint64(1) | (np.bincount(self.which, minlength=len(self.anchors)) > 1)

    def judge(self, flags: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """For every run of every text: whether it repeats as a whole, and whether its strings are to be compared."""
        whole, differs = (joined_bits(flags, name)[self.which] for name in ("repeated", "differs"))
        return whole, self.first & (differs | np.concatenate([t.inner for t in self.texts]))

    def per_text(self, *of_runs: np.ndarray):
        """Each text with its part of arrays over all runs."""
        ends = np.cumsum([len(t.runs) for t in self.texts])[:-1]
        return zip(self.texts, *(np.split(x, ends) for x in of_runs), strict=True)

    def strings(self, compared: np.ndarray) -> list[np.ndarray]:
        """Hashes of the strings in the marked runs, text by text."""
        return [t.hashes(t.strings(c), t.length) for t, c in self.per_text(compared)]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before; true for the first."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def joined_bits(flags: pd.DataFrame, name: str) -> np.ndarray:
    """The bits that all slices sent back to a block, in order."""
    flags = flags.sort_values("slice")
    bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(flags[name], flags["count"], strict=True)]
    return np.concatenate([*bits, np.empty(0, np.uint8)]).astype(bool)


def bits_by_row(parts: pd.DataFrame, **found: np.ndarray) -> pd.DataFrame:
    """Answer each block's slice with one bit per entry and question."""
    counts = [len(h) for h in parts["hashes"]]
    ends = np.cumsum(counts)[:-1]
    answers = {name: [np.packbits(x).tobytes() for x in np.split(bits, ends)] for name, bits in found.items()}
    return pd.DataFrame({"block": parts["block"], "slice": parts["slice"], "count": counts, **answers})


def compare_runs(parts: pd.DataFrame) -> pd.DataFrame:
    """Of one slice of anchors: which runs occur twice, and which share their anchor with another run."""
    anchors, runs = (np.concatenate(list(parts[name])).view(np.uint64) for name in ("hashes", "runs"))
    twice, runs = (runs & np.uint64(1)).astype(bool), runs & ~np.uint64(1)
    order = np.lexsort((runs, anchors))
    new_run, new_anchor = changes(anchors[order], runs[order]), changes(anchors[order])
    run, anchor = np.cumsum(new_run) - 1, np.cumsum(new_anchor) - 1
    repeated, differs = np.empty(len(order), bool), np.empty(len(order), bool)
    repeated[order] = (np.bincount(run, weights=1 + twice[order]) > 1)[run]
    differs[order] = (np.bincount(anchor, weights=new_run) > 1)[anchor]
    return bits_by_row(parts, repeated=repeated, differs=differs)


def compare_strings(parts: pd.DataFrame) -> pd.DataFrame:
    """Of one slice of strings: which occur in several blocks."""
    _, which, counts = np.unique(np.concatenate(list(parts["hashes"])), return_inverse=True, return_counts=True)
    return bits_by_row(parts, repeated=counts[which] > 1)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else, the same text included.

    Strings never cross documents and are judged on the texts as given. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``spans`` (start and end of each run).
    Null, empty and short texts lose nothing; every row counts, also if its id repeats; an empty table gives no rows.
    Strings are compared by 64-bit hashes.
    """
    blocks = id_blocks(texts(docs), block_bytes)
    slices = max(1, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def send_runs(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows.sort_values(["doc_id", "text"]), length)
        cuts = slice_starts(block.anchors, slices)
        hashes, runs = (np.split(x.view(np.int64), cuts) for x in (block.anchors, block.runs))
        return pd.DataFrame({"slice": range(slices), "block": rows["block"].iloc[0], "hashes": hashes, "runs": runs})

    def send_strings(rows: pd.DataFrame, flags: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows.sort_values(["doc_id", "text"]), length)
        distinct = np.unique(np.concatenate(block.strings(block.judge(flags)[1])))
        hashes = np.split(distinct.view(np.int64), slice_starts(distinct, slices))
        return pd.DataFrame({"slice": range(slices), "block": rows["block"].iloc[0], "hashes": hashes})

    def remove(rows: pd.DataFrame, flags: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        block, of_strings = Block(rows, length), flags["differs"].isna()
        whole, compared = block.judge(flags[~of_strings])
        strings = block.strings(compared)
        _, which, counts = np.unique(np.concatenate(strings), return_inverse=True, return_counts=True)
        twice = ((counts > 1) | joined_bits(flags[of_strings], "repeated"))[which]
        twice = np.split(twice, np.cumsum([len(s) for s in strings])[:-1])
        out = []
        for doc_id, own, (text, all_of, some_of) in zip(rows["doc_id"], twice, block.per_text(whole, compared), strict=True):
            edges = np.zeros(len(text.data) + 1, np.int64)
            for starts in (text.strings(all_of), text.strings(some_of)[own]):
                edges[starts] += 1
                edges[starts + length] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            bounds = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
            kept = np.frombuffer(text.data, np.uint8)[~gone].tobytes()
            out.append((doc_id, len(gone), int(gone.sum()), len(bounds), hashlib.sha256(kept).hexdigest(), bounds.tolist()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    grouped = blocks.groupBy("block")
    answer = "block int, slice int, count long, repeated binary"
    runs = grouped.applyInPandas(send_runs, "slice int, block int, hashes array<long>, runs array<long>")
    of_runs = written(runs.groupBy("slice").applyInPandas(compare_runs, f"{answer}, differs binary"), "runs")
    strings = grouped.cogroup(of_runs.groupBy("block")).applyInPandas(send_strings, "slice int, block int, hashes array<long>")
    of_strings = strings.groupBy("slice").applyInPandas(compare_strings, answer)
    flags = of_runs.unionByName(of_strings, allowMissingColumns=True)
    return grouped.cogroup(flags.groupBy("block")).applyInPandas(
        remove,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>",
    )
