"""The similarity join against all pairs, on made-up texts with chains of near copies."""

import random
import re

import numpy as np
import pytest

from starloom.llm import ngram_join
from starloom.llm.ngram_join import Region, similar_documents

SCHEMA = "doc_id long, text string, region int, count string"


def made_up_rows():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdef", k=rng.randint(1, 5))) for _ in range(200)]
    rows, shared = [], rng.choices(words, k=60)
    for base in range(8):
        text = rng.choices(words, k=rng.randint(40, 160))
        for _ in range(rng.choice([1, 2, 30])):
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text).upper() if rng.random() < 0.2 else "\t".join(text))
        rows.append(" ".join(shared + rng.choices(words, k=20)))
    rng.shuffle(rows)
    rows += ["", None, " \n", "one", "ONE", "one two", "two one", "É b c", "é b c"]
    return [(i, t, 1, "x") for i, t in enumerate(rows)] + [(None, "one", 1, "x")]


def plain(rows):
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            w = re.findall(r"[^\x20\x09-\x0D]+", lower)
            sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {i: new if c == old else c for i, c in label.items()}
    return sorted((i, len(s), label[i]) for i, s in sets.items())


@pytest.mark.parametrize("part_rows", [5, 3000])
def test_matches_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(ngram_join, "PART_ROWS", part_rows)
    rows = made_up_rows()
    assert sorted(tuple(r) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()) == plain(rows)


def test_shared_notices_do_not_chain_texts_together(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "ORDER_SAMPLE", 20)
    rng = random.Random(5)
    notices = [[f"n{n}w{k}" for k in range(25)] for n in range(60)]
    texts = [
        " ".join(rng.choice(notices) + [f"own{i}w{k}" for k in range(20)] + rng.choice(notices) + rng.choice(notices))
        for i in range(600)
    ]
    rows = [(i, t, 1, "x") for i, t in enumerate([*texts, *(t + " more" for t in texts[:20])])]
    seen, join = [], ngram_join.join_regions
    monkeypatch.setattr(ngram_join, "join_regions", lambda members, *rest: seen.append(members) or join(members, *rest))
    found = sorted(tuple(r) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == plain(rows)
    assert 2 <= max(r["count"] for r in seen[0].groupBy("region").count().collect()) < 0.25 * len(rows)


def test_regions_lose_no_link():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 5000, (4, 80))
    sets = []
    for i in range(300):
        own = base[i % 4].copy()
        own[rng.integers(0, 80, i % 9)] = rng.integers(0, 5000)
        sets.append(np.unique(own))
    region, pairs = Region(sets, np.arange(300), 90), Region(sets, np.arange(300), 90)
    region.join(np.arange(300))
    pairs.compare(np.arange(300))
    same = region.groups[:, None] == region.groups
    assert (same == (pairs.groups[:, None] == pairs.groups)).all()


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
