"""Pack documents into training sequences by their length histogram, shortest pack first.

Each document is tokenised, ended by one id and cut into full sequences and a rest. Only the histogram of piece
lengths (one count per length) reaches Spark's driver. There the lengths are placed longest first, each into the
shortest pack that it still fits, many equal packs at a time. The packing patterns then go back to the pieces by
their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import texts, written

SEQUENCE = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Pieces of one length are ranked in this many parts, so that no length meets in one task.
RANK_PARTS = 256
# A worker keeps the ids of the words met last, in two generations of this size.
CACHED_WORDS = 300_000
CLOSING = tuple(",.;:!?")
SPECIAL, WORD_END = "<|", "\0"
_TOKENIZERS: dict[str, WordTokenizer] = {}


class WordTokenizer(dict):
    """Token ids of texts, as little-endian 32-bit bytes; a dictionary that remembers the ids of recurring words.

    The vocabulary never joins text across white space, so words can be encoded apart. Words of letters alone, nearly
    all there are, are merged from the same vocabulary by a faster library.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = letter_encoding(self.tokenizer.get_vocab())
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            lower = word.lower()  # the vocabulary has lower case only
            if word[-1:] in CLOSING and lower[-2:-1].isalpha():
                ids = self[word[:-1]] + self[word[-1]]  # a mark after a letter is a token of its own
            elif lower.isalpha() and "Σ" not in word and is_normalized("NFC", word):
                ids = array("I", self.letters.encode_ordinary(lower + WORD_END)).tobytes()
            else:
                ids = self.encode(word)
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if SPECIAL in text:  # it may hold a special token, which stands for itself within words too
            return self.encode(text)
        data = b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        return data


def letter_encoding(vocabulary: dict[str, int]):
    """The vocabulary's merges for single lower-case words that ``WORD_END`` closes."""
    import tiktoken

    # The letters that the vocabulary writes for bytes: printable ones stand for themselves, others follow from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + at): b for at, b in enumerate(others)}
    ranks = {}
    for token, i in vocabulary.items():
        if not token.startswith(SPECIAL):
            own = token.removesuffix("</w>")
            ranks[bytes(map(byte.__getitem__, own)) + (WORD_END.encode() if own != token else b"")] = i
    return tiktoken.Encoding("letters", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})


def word_tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer for a vocabulary, with what it remembers from earlier tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns with their counts: lengths longest first, each into the shortest pack with room."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, held in packs.items() if held), default=0)
            if room < length:
                packs.setdefault(size - length, []).append(((length,), left))
                break
            pattern, count = packs[room].pop()
            used = min(left, count)
            if count > used:
                packs[room].append((pattern, count - used))
            packs.setdefault(room - length, []).append(((*pattern, length), used))
            left -= used
    return [entry for held in packs.values() for entry in held]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where the ranks of each length go: from ``rank`` on, to ``sequence`` and the following ones, at ``offset``."""
    rows, ranks, sequence = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + count
            offset += length
        sequence += count
    found = pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64")
    return found.sort_values(["length", "rank"], ignore_index=True)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``size`` ids; ``ids`` are kept on request."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_tokenizer(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = encoder.ids(text) + end
                for start in range(0, len(data), 4 * size):
                    piece = data[start : start + 4 * size]
                    row = (doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(data) // 4)
                    rows.append((*row, np.frombuffer(piece, "<u4").astype(np.int32)) if keep_ids else row)
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    schema = ", ".join(f"{c} {'array<int>' if c == 'ids' else 'long'}" for c in columns)
    return texts(docs).mapInPandas(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """Give every piece of every document its place in a sequence of at most ``size`` tokens.

    ``tokenizer`` is the path of a vocabulary whose words end at white space (default: in the folder that
    TOKENIZER_DIR names). Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``
    and ``offset``, and ``ids`` if asked for. Null and empty texts give one piece holding the end id; a repeated id
    is packed once per row; an empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS)).alias("part")
    pieces = written(token_pieces(docs, path, size, end_id, keep_ids).select("*", part), "token-pieces")
    counts = pieces.groupBy("length", "part").count()
    histogram = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    table = slots(pack_lengths(histogram, size))
    lengths, ranks, sequences, offsets = (table[c].to_numpy() for c in table)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    firsts = counts.select("length", "part", before.alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Slots are in order of length and first rank; a piece belongs to the last slot not after it.
        first = np.searchsorted(lengths, length.to_numpy())
        last = np.searchsorted(lengths, length.to_numpy(), side="right") - 1
        while (first < last).any():
            middle = (first + last + 1) // 2
            after = ranks[middle] > rank.to_numpy()
            first, last = np.where(after, first, middle), np.where(after, middle - 1, last)
        return pd.DataFrame({"sequence_id": sequences[first] + rank.to_numpy() - ranks[first], "offset": offsets[first]})

    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(firsts, ["length", "part"])
    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("before")))
    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset", *["ids"] * keep_ids]
    return placed.select(*kept)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves, from pieces placed with ``keep_ids``: ``sequence_id``, ``ids`` and ``doc_ids`` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
