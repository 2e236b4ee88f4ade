"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

Terms and word stems that mark toxic texts are learned from labelled documents and stored in a trie. The trie is
intersected with Levenshtein automata: a state of the resulting automaton is the set of trie places that a word's
letters may lead to, each with the errors spent. States are built when first met, so most words end after a few
letters. Each hit is weighed by a window of words around it, which tells quotation from abuse, and a logistic model
over the counts of each kind of hit gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import bounded_sample, fit_logistic, logistic, texts, written

TRAINING_ROWS = 20_000
STEM_LENGTHS = (5, 6, 7)
FUZZY_FROM = 5  # shorter terms allow no error
CONTEXT = 6
MIN_HASHES = 4
QUOTE_MARKS = frozenset("\"“”„«»‹›")
MARKS = ".,;:!?()[]%&$*#|'\"“”„«»‹›-"
REPORTING = frozenset("said says wrote quote quoted called dit cite sagte schrieb zitat dijo cita escribió".split())


class TermAutomaton:
    """Which lexicon entry a word matches: exactly, with one error, or by its stem.

    Entries ending in ``*`` are stems: words that begin with them match, without errors.
    """

    def __init__(self, entries: Iterable[str]) -> None:
        self.trie: dict = {}
        for entry in entries:
            node = self.trie
            for letter in entry.rstrip("*"):
                node = node.setdefault(letter, {})
            node["stem" if entry.endswith("*") else "term"] = len(entry)
        self.states: dict[frozenset, dict] = {}
        self.nodes = {0: self.trie}
        self.numbers = {id(self.trie): 0}
        self.start = self.state({(0, 0)})

    def number(self, node: dict) -> int:
        if id(node) not in self.numbers:
            self.numbers[id(node)] = len(self.nodes)
            self.nodes[len(self.nodes)] = node
        return self.numbers[id(node)]

    def children(self, place: int) -> Iterator[tuple[str, int]]:
        return ((letter, self.number(node)) for letter, node in self.nodes[place].items() if len(letter) == 1)

    def state(self, places: set[tuple[int, int]]) -> dict:
        """The state of a set of (trie place, errors); a letter left out of the word costs an error."""
        places = places | {(child, 1) for place, errors in places if not errors for _, child in self.children(place)}
        key = frozenset((p, e) for p, e in places if not (e and (p, 0) in places))
        if key not in self.states:
            verdict = ""
            for place, errors in key:
                length = self.nodes[place].get("term", 0)
                if length and not errors:
                    verdict = "exact"
                elif length >= FUZZY_FROM and errors and not verdict:
                    verdict = "fuzzy"
                if "stem" in self.nodes[place] and not errors:
                    verdict = "stem"
            self.states[key] = {"places": key, "verdict": verdict, "final": verdict == "stem"}
        return self.states[key]

    def step(self, state: dict, letter: str) -> dict | None:
        after = set()
        for place, errors in state["places"]:
            for other, child in self.children(place):
                if other == letter:
                    after.add((child, errors))
                elif not errors:
                    after.add((child, 1))  # another letter
            if not errors:
                after.add((place, 1))  # a letter too many
        state[letter] = self.state(after) if after else None
        return state[letter]

    def match(self, word: str) -> str:
        """``exact``, ``fuzzy``, ``stem`` or an empty string."""
        state = self.start
        for letter in word:
            if letter in state:
                state = state[letter]
            else:
                state = self.step(state, letter)
            if state is None:
                return ""
            if state["final"]:
                return "stem"
        return state["verdict"]


def hits(text: str, automaton: TermAutomaton) -> list[float]:
    """Counts of exact, misspelled and stem hits, those in quotation, and the share of hits among the words."""
    words = text.lower().split()
    found, counts, quoted = [], [0, 0, 0], 0
    match = automaton.match
    for at, word in enumerate(words):
        kind = match(word if word.isalpha() else word.strip(MARKS))
        if kind:
            found.append((at, kind))
    for at, kind in found:
        around = words[max(0, at - CONTEXT) : at + CONTEXT + 1]
        if any(w in REPORTING or not QUOTE_MARKS.isdisjoint(w) for w in around):
            quoted += 1
        else:
            counts[("exact", "fuzzy", "stem").index(kind)] += 1
    return [*np.log1p([*counts, quoted]), 10 * len(found) / max(10, len(words))]


def signature(text: str) -> Column:
    """The smallest hashes of a text's pairs of neighbouring words, by several hash functions.

    Near copies mostly share all of them; other texts, whatever words they have in common, hardly ever do.
    """
    words = F.split(F.lower(text), r"\s+")
    following = F.slice(words, F.lit(2), F.size(words))

    def smallest(seed: int) -> Column:
        return F.array_min(F.zip_with(words, following, lambda a, b: F.xxhash64(a, b, F.lit(seed))))

    return F.array(*map(smallest, range(MIN_HASHES)))


def learn_entries(labelled: DataFrame) -> list[str]:
    """Words and stems that occur in at least 20 times as large a share of toxic as of clean texts.

    Of near copies with the same label, one is counted.
    """
    single = labelled.withColumn("_copy", signature("text")).dropDuplicates(["_copy", "toxic"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = {w.strip(MARKS) for w in text.lower().split()}
                stems = {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) >= n}
                seen[int(toxic)].update({w for w in words if len(w) > 2} | stems | {""})
            terms = [t for t in seen[0].keys() | seen[1].keys() if t == "" or seen[0][t] + seen[1][t]]
            yield pd.DataFrame({"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

    counts = single.select("text", "toxic").mapInPandas(count, "term string, clean long, toxic long")
    sums = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 5")
    sums = written(sums, "term-counts")
    whole = sums.where("term = ''").first()
    if not whole:
        return []
    odds = whole["toxic"] / max(1, whole["clean"])
    good = sums.where("term != ''").where(F.col("toxic") > 20 * odds * (F.col("clean") + 0.25))
    return sorted(r["term"] for r in good.select("term").collect())  # bounded, as the labelled texts are


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text from 0 to 1, learning from labelled documents outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``toxic``. Documents whose ``crc32(doc_id)`` is divisible by 5 are never learned
    from. At most about ``training_rows`` labelled documents are used. Returns ``doc_id``, ``held_out``, ``score``
    and ``predicted``. Null and empty texts have no hits and get the lowest score; repeated rows get equal scores;
    without labels every score is 0.5 or less.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    known = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    known = bounded_sample(known.where(~held_out), training_rows)
    labelled = written(texts(docs).join(F.broadcast(known), "doc_id"), "labelled")  # at most ``training_rows`` small rows
    entries = learn_entries(labelled)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(entries)
        for batch in batches:
            yield pd.DataFrame({"hits": [hits(t, automaton) for t in batch["text"]], "toxic": batch["toxic"]})

    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInPandas(features, "hits array<double>, toxic int")
    sample = rows.toPandas()
    weights = fit_logistic(np.stack(sample["hits"]), sample["toxic"].to_numpy(float)) if len(sample) else np.zeros(6)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(entries)
        for batch in batches:
            found = np.array([hits(t, automaton) for t in batch["text"]]).reshape(-1, 5)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": logistic(found @ weights[:-1] + weights[-1])})

    scored = texts(docs).mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
