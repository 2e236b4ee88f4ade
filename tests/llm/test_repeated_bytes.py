"""Removal of repeated byte strings against a plain count of all strings."""

import hashlib
import random
from collections import Counter

import pytest

from starloom.llm.repeated_bytes import remove_repeated_bytes

SCHEMA = "doc_id long, text string, block int, hashes string"


def plain(rows, length):
    data = [(i, (text or "").encode()) for i, text, *_ in rows if i is not None]
    seen = Counter(d[s : s + length] for _, d in data for s in range(len(d) - length + 1))
    out = []
    for i, d in data:
        gone = [False] * len(d)
        for s in range(len(d) - length + 1):
            if seen[d[s : s + length]] > 1:
                gone[s : s + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not before for before, g in zip([False, *gone], gone, strict=False))
        out.append((i, len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abé ", k=rng.randint(5, 90))) for _ in range(8)]
    rows = []
    for i in range(70):
        text = "".join(rng.choices(passages, k=rng.randint(0, 4)))
        if text and i % 3 == 0:
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["x", "", "yz"]) + text[at + 1 :]
        rows.append((i, text, 1, "x"))
    rows += [(80, None, 1, "x"), (81, "ab" * 60, 1, "x"), (82, "q" * 25, 1, "x"), (83, "w" * 20, 1, "x"), (84, "xyz" * 9, 1, "x")]
    return [*rows, rows[3], (None, passages[0] * 2, 1, "x")]


@pytest.mark.parametrize(("seed", "block_bytes"), [(1, 400), (2, 10**9), (3, 900)])
def test_matches_plain_count(spark, seed, block_bytes):
    rows = made_up_rows(seed)
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length=20, block_bytes=block_bytes).drop("spans")
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 20)


def test_short_texts_and_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert remove_repeated_bytes(spark.createDataFrame([(1, "short", 0, None)], SCHEMA)).first().n_removed == 0
