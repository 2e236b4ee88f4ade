"""Toxicity: the automaton against plain edit distances, and held-out accuracy on made-up texts."""

import random
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.toxicity import FUZZY_FROM, TermAutomaton, hits, learn_entries, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@given(st.lists(st.text("abc", min_size=3, max_size=7), min_size=1, max_size=6), st.lists(st.text("abc", max_size=8), max_size=30))
@settings(max_examples=80, deadline=None)
def test_automaton_matches_edit_distance(terms, words):
    automaton = TermAutomaton(terms)
    for word in words:
        near = any(distance(word, t) <= 1 and len(t) >= FUZZY_FROM for t in terms)
        assert automaton.match(word) == ("exact" if word in terms else "fuzzy" if near else "")


def test_stems_and_quotation():
    automaton = TermAutomaton(["nasty", "vilep*"])
    assert automaton.match("vilepest") == "stem" and automaton.match("vile") == ""
    assert hits("you nasty, person", automaton)[0] > 0 == hits('she said "nasty" today', automaton)[0]


def test_held_out_accuracy(spark):
    rng = random.Random(8)  # made-up words stand for insults
    plain = ["".join(rng.choices("aeioulmnr", k=rng.randint(3, 9))) for _ in range(900)]
    rows, labels = [], []
    for i in range(800):
        words, toxic = rng.choices(plain, k=60), i % 5 == 1
        if toxic:
            words[rng.randrange(60)] = rng.choice(["grzbox", "fwtzik", "kxqdup", "grzbx"])
        rows.append((i, " ".join(words), 1))
        labels.append((i, int(toxic), 1.0))
    rows += [(900, None, 1), (901, "", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = spark.createDataFrame([*labels, (None, 1, 0.0), (5, None, 0.0)], "doc_id long, toxic int, score double")
    got = {r.doc_id: r for r in score_toxicity(docs, known).collect()}
    assert len(got) == 802 and got[900].predicted == got[901].predicted == 0
    held = [i for i in range(800) if got[i].held_out]
    assert held == [i for i in range(800) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum(got[i].predicted == (i % 5 == 1) for i in held) > 0.95 * len(held)


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, none).first().score <= 0.5
    assert score_toxicity(docs.limit(0), none).count() == 0


def test_only_real_copies_count_once(spark):
    rng = random.Random(3)  # made-up words stand for insults and common words
    common = [f"c{i}" for i in range(30)]

    def text(*own):
        return " ".join(rng.sample([*common, *own], len(common) + len(own)))

    rows = [(text("grzb"), 1) for _ in range(10)] + [(text("fwtz"), 1)] * 10 + [(text(), 0) for _ in range(60)]
    entries = learn_entries(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grzb" in entries and "fwtzi" not in entries and "fwtz" not in entries


def test_keeps_every_entry_that_marks_toxic_texts(spark):
    rng = random.Random(4)  # made-up words stand for insults
    terms = [f"t{i}" for i in range(100, 800)]
    rows = [(" ".join(rng.sample(terms, 700)), 1) for _ in range(6)] + [(" ".join(rng.sample("abcdefghijklmn", 14)), 0) for _ in range(60)]
    assert learn_entries(spark.createDataFrame(rows, "text string, toxic int")) == terms
