"""Remove passages that an earlier document, or an earlier place of the same one, already holds word for word.

Every window of a fixed number of words gets a Rabin-Karp hash. Documents lie in blocks in id order; a block sends
each of its distinct hashes once, in slices by hash range, and the slices of all blocks meet to count them. What
returns to a block is one bit per hash: seen in an earlier block or not. Windows that came earlier merge into maximal
intervals of words to remove. A passage that a third of all documents share is one entry per block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from starloom.llm.common import id_blocks, texts

WINDOW = 20
BLOCK_BYTES = 8_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided out modulo 2**64


def rolling_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``window`` values, modulo 2**64, with its bits mixed."""
    if len(values) < window:
        return np.empty(0, np.uint64)
    hashes = np.zeros(len(values) - window + 1, np.uint64)
    for shift in range(window):
        hashes *= np.uint64(BASE)
        hashes += values[shift : len(values) - window + 1 + shift]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(text: str, window: int) -> np.ndarray:
    """Hash of every window of a text; bytes split at ASCII white space only."""
    words = text.encode().split()
    return rolling_hashes(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), window)


def slice_starts(distinct: np.ndarray, slices: int) -> np.ndarray:
    """Where each slice by hash range starts in a sorted array of hashes."""
    bounds = [(i << 64) // slices for i in range(1, slices)]
    return np.searchsorted(distinct, np.array(bounds, dtype=np.uint64))


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id or further ahead in the same one, in the texts as given. Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text`` (kept words joined by single spaces).
    Null, empty and short texts lose nothing; rows that repeat an id count in the order of their texts; an empty
    table gives no rows. Windows are compared by 64-bit hashes.
    """
    blocks = id_blocks(texts(docs), block_bytes)
    slices = max(1, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def hashes_of(block: pd.DataFrame) -> pd.DataFrame:
        number = int(block["block"].iloc[0])
        distinct = np.unique(np.concatenate([window_hashes(text, window) for text in block["text"]]))
        parts = np.split(distinct.view(np.int64), slice_starts(distinct, slices))
        return pd.DataFrame({"slice": range(slices), "block": number, "hashes": parts})

    def seen_before(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("block")
        lengths = [len(h) for h in parts["hashes"]]
        values = np.concatenate(list(parts["hashes"]))
        order = np.argsort(values, kind="stable")  # of equal hashes, that of the first block leads
        later = np.zeros(len(values), bool)
        later[order[1:]] = values[order[1:]] == values[order[:-1]]
        bits = [np.packbits(x).tobytes() for x in np.split(later, np.cumsum(lengths)[:-1])]
        return pd.DataFrame({"block": parts["block"], "slice": parts["slice"], "count": lengths, "seen": bits})

    def remove(block: pd.DataFrame, flags: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "text"])
        hashes = [window_hashes(text, window) for text in block["text"]]
        flags = flags.sort_values("slice")
        seen = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(flags["seen"], flags["count"], strict=True)]
        every = np.concatenate(hashes)
        _, first, which = np.unique(every, return_index=True, return_inverse=True)
        repeated = np.concatenate(seen).astype(bool)[which] if len(every) else np.empty(0, bool)
        repeated |= first[which] != np.arange(len(every)) if len(every) else False
        rows, at = [], 0
        for doc_id, text, count in zip(block["doc_id"], block["text"], map(len, hashes), strict=True):
            own = text.encode().split()
            # +1 where a repeated window starts and -1 where it ends: positive sums are the intervals to remove.
            starts = repeated[at : at + count].astype(np.int64)
            edges = np.zeros(len(own) + 1, np.int64)
            edges[:count] += starts
            edges[window : window + count] -= starts
            gone = np.cumsum(edges)[: len(own)] > 0
            kept = b" ".join([w for w, g in zip(own, gone.tolist(), strict=True) if not g] if gone.any() else own)
            rows.append((doc_id, len(own), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            at += count
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    flags = (
        blocks.groupBy("block")
        .applyInPandas(hashes_of, "slice int, block int, hashes array<long>")
        .groupBy("slice")
        .applyInPandas(seen_before, "block int, slice int, count long, seen binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(flags.groupBy("block"))
        .applyInPandas(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    )
