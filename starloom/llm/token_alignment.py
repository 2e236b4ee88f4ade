"""Align two tokenizers over a corpus: which ids of the one stand for which ids of the other, and how often.

Both tokenise the same bytes, so the places where tokens of both end cut a text into groups. Most groups hold one
token each with the same bytes, and an id's counterpart with its own bytes is known before any text is read. Such
links are counted in vectors as long as the vocabulary. Only the others, pairs of ids with different bytes, are
counted through a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import salted_join, texts, written

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START = "▁"
# A pair of ids is one number: the first id, then this many bits for the second.
ID_BITS = 20
# Documents whose links are held in memory together.
ROWS_AT_ONCE = 500

FACTS = ["n_a", "n_b", "n_groups", "n_links"]
SCHEMA = (
    f"doc_id long, row long, {', '.join(f'{c} long' for c in FACTS)}, groups_sha256 string, "
    "own array<int>, own_times array<int>, pairs array<long>, pair_times array<int>"
)


class Aligner:
    """A byte-level vocabulary (A) and a piece vocabulary (B), with the bytes of all their ids."""

    def __init__(self, ranks: str, pieces: str) -> None:
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_bytes = [token for token, _ in sorted(known.items(), key=lambda item: item[1])]
        self.b_bytes = [self.piece_bytes(i) for i in range(self.second.get_piece_size())]
        ids = {}
        for i, token in enumerate(self.b_bytes):
            if token not in ids or not self.second.is_byte(i):
                ids[token] = i
        #: For each id of A, the id of B with the same bytes, or -1.
        self.counterpart = np.array([ids.get(token, -1) for token in self.a_bytes])
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        #: Ids as text, each followed by the mark between tokens, then each followed by the mark at a group's end.
        self.a_names, self.b_names = (
            np.array([f"{i}{mark}" for mark in marks for i in range(len(side))], object)
            for side, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
        )

    def piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.second.is_control(i) else piece.replace(WORD_START, " ").encode()

    def align(self, text: str) -> tuple:
        """One document's counts, hash of its groups, and links: ids with their counterpart, and other pairs."""
        whole, second = f" {text}".encode(), self.second.encode(text)
        a, b = np.array(self.first.encode_ordinary(f" {text}")), np.array(second)
        if (
            not text
            or b"".join(map(self.a_bytes.__getitem__, a.tolist())) != whole
            or b"".join(map(self.b_bytes.__getitem__, second)) != whole
        ):
            return (0, 0, 0, 0, "", [], [], [], [])
        ends = np.zeros(len(whole) + 1, np.int8)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends[a_ends] = 1
        ends[b_ends] += 2
        # Between two neighbouring ends of any kind, exactly one token of each side overlaps: that is a link.
        cuts = ends[ends > 0]
        a_cut, b_cut, both = cuts & 1, cuts >> 1, cuts == 3
        a_at, b_at = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        linked_a, linked_b = a[a_at], b[b_at]
        same = self.counterpart[linked_a] == linked_b
        own, own_times = np.unique(linked_a[same], return_counts=True)
        pairs, pair_times = np.unique((linked_a[~same].astype(np.int64) << ID_BITS) + linked_b[~same], return_counts=True)
        return (len(a), len(b), both.sum(), len(cuts), self.digest(a, b, ends[a_ends] == 3, ends[b_ends] == 3),
                own, own_times, pairs, pair_times)

    def digest(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """Hash of all groups as ``a1,a2|b1;a3|b2,b3``; the flags tell which tokens are the last of their group."""
        a_after, b_after = np.append(0, np.flatnonzero(a_last) + 1), np.append(0, np.flatnonzero(b_last) + 1)
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + b_after[np.cumsum(a_last) - a_last]] = self.a_names[a + a_last * len(self.a_bytes)]
        names[np.arange(len(b)) + a_after[np.cumsum(b_last) - b_last + 1]] = self.b_names[b + b_last * len(self.b_bytes)]
        return sha256("".join(names)[:-1].encode()).hexdigest()


@cache
def aligner(ranks: str, pieces: str) -> Aligner:
    """This worker's aligner for two vocabulary files."""
    return Aligner(ranks, pieces)


def counted(column: str, size: int):
    """A step that counts, for each id, the rows whose array ``column`` holds it, in one vector for each task."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.concatenate([*batch[column], np.empty(0, int)]).astype(int), minlength=size)
        yield pd.DataFrame({"id": np.flatnonzero(total), "docs": total[total > 0]})

    return count


def align_tokenizers(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How each document's tokens of two vocabularies cover each other, and how common its links are in the corpus.

    ``folder`` holds both vocabularies' files (default: the one that TOKENIZER_DIR names). A link is a pair of
    tokens whose bytes overlap; its count is the number of rows that hold its pair of ids. Returns one row per row of
    ``docs``: ``doc_id``, numbers of tokens, groups and links, ``n_best`` (links whose count is the highest of their
    first id, ties included), ``count_sum`` (counts added over the links) and ``groups_sha256``. Null and empty texts, and
    texts that a vocabulary cannot give back byte for byte, have no tokens: zeros and an empty hash. Rows without an
    id are left out; an empty table gives no rows.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, RANKS), os.path.join(folder, PIECES)
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(*files)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                found = pd.DataFrame([both.align(text) for text in part["text"]], columns=names[2:])
                found.insert(0, "row", part["row"].to_numpy())
                found.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield found

    rows = texts(docs).withColumn("row", F.monotonically_increasing_id())
    aligned = written(rows.mapInPandas(tokens, SCHEMA), "aligned-tokens")

    # Links between an id and its counterpart: as many counts as the vocabulary has ids.
    size = len(aligner(*files).a_bytes)
    own, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    vectors = aligned.select("own").mapInPandas(counted("own", size), "id long, docs long")
    for row in vectors.groupBy("id").agg(F.sum("docs").alias("docs")).collect():
        own[row["id"]] = row["docs"]
    # All other links.
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("link")).select("row", "link.*")
    counts = written(links.groupBy("pairs").agg(F.count("*").alias("docs")), "link-counts")
    first_id = F.shiftright("pairs", ID_BITS)
    for row in counts.groupBy(first_id.alias("id")).agg(F.max("docs").alias("docs")).collect():  # one row per id at most
        best[row["id"]] = row["docs"]
    best = np.maximum(best, own)

    @F.pandas_udf("boolean")
    def is_best(ids: pd.Series, docs: pd.Series) -> pd.Series:
        return pd.Series(best[ids.to_numpy()] == docs.to_numpy())

    @F.pandas_udf("n_best long, count_sum long")
    def own_links(ids: pd.Series, times: pd.Series) -> pd.DataFrame:
        found = [(t[own[i] == best[i]].sum(), (own[i] * t).sum()) for i, t in zip(ids, times, strict=True)]
        return pd.DataFrame(found, columns=["n_best", "count_sum"])

    # The counts grow with the corpus, so they are never sent to all tasks, however few a small corpus has.
    lookup = counts.withColumn("best", is_best(first_id, "docs")).hint("merge")
    scored = salted_join(links, lookup, ["pairs"], "inner", F.col("row"))
    others = scored.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("pair_times"))).alias("n_best"),
        F.sum(F.col("docs") * F.col("pair_times")).alias("count_sum"),
    )
    kept = aligned.select("doc_id", "row", *FACTS, "groups_sha256", own_links("own", "own_times").alias("of_own"))

    def total(column: str):
        return (F.col(f"of_own.{column}") + F.coalesce(column, F.lit(0))).alias(column)

    return kept.join(others, "row", "left").select("doc_id", *FACTS, total("n_best"), total("count_sum"), "groups_sha256")
