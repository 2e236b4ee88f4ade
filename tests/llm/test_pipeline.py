"""The whole pipeline on made-up documents: each decision takes effect and columns stay."""

import random

from corpus_pipeline import STAGES, drop_near_copies
from starloom.llm.common import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_stages_in_turn(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(2000)]
    good = [" ".join(rng.choices(words, k=120)) for _ in range(150)]
    near = [f"{t} {rng.choice(words)}" for t in good[:20]]
    junk = ["%%% ".join(rng.choices(words, k=90)) for _ in range(30)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(good + near + good[:15] + junk)]
    rows += [(900, None, None, None, None), (None, "no id", None, "a", 5), rows[0]]
    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in STAGES:
        before, docs = docs.columns, written(stage(spark, docs, ""), "stage")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert name == "packing" or docs.columns == before
    assert set(range(185)) <= set(kept["quality"]) and not set(range(185, 215)) & set(kept["quality"])
    assert sorted(kept["exact duplicates"]) == list(range(170))
    assert sorted(kept["near duplicates"]) == list(range(150))
    assert set(kept["source mix"]) == set(kept["packing"]) <= set(range(150))


def test_near_copies_of_one_changed_word(spark):
    # Made-up texts of 50 words: they share 46 - 5 of 51 five-word runs (80 %), but 48 - 3 of 51 three-word runs (88 %).
    words = [f"word{i}" for i in range(50)]
    changed = [*words[:25], "other", *words[26:]]
    rows = [(1, " ".join(words), "en", "a", 0), (2, " ".join(changed), "en", "a", 0), (3, "something else", "en", "a", 0)]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
