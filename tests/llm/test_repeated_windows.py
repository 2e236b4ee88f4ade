"""Removal of repeated word windows against a plain search over all windows."""

import hashlib
import random
import re

import pytest

from starloom.llm.repeated_windows import remove_repeated_windows

SCHEMA = "doc_id long, text string, block int"


def plain(rows, window):
    seen, out = set(), []
    for i, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(3, 30))) for _ in range(6)]
    rows = [(i, "\n".join(rng.choices(passages, k=rng.randint(0, 4))) + f" own {i}", 1) for i in range(80)]
    return rows + [(90, None, 1), (91, "", 1), (92, "x " * 5000, 1), (7, "a b c", 1), (7, "a b c", 1), (None, "a b c", 1)]


@pytest.mark.parametrize("block_bytes", [300, 10**9])
def test_matches_plain_search(spark, block_bytes):
    rows = made_up_rows()
    got = remove_repeated_windows(spark.createDataFrame(rows, SCHEMA), window=5, block_bytes=block_bytes)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 5)


def test_no_windows_and_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], SCHEMA)).count() == 0
    assert remove_repeated_windows(spark.createDataFrame([(1, None, 0)], SCHEMA)).first().n_words == 0
