"""Find license notices in texts: exact phrases, and short notices with a few typing errors.

A notice with at most ``e`` errors, cut into ``e + 1`` pieces, holds at least one piece unharmed. So one automaton
looks for all pieces at once; only around its hits does the ``regex`` library check the whole notice with bounded
errors and report the span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import texts

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Label, words of the notice, and how many characters may differ.
NOTICES = (
    ("apache", "licensed under the apache license", 3),
    ("bsd", "redistribution and use in source and binary forms", 4),
    ("cc-by", "creative commons attribution", 2),
    ("cc-by", "licensed under cc by", 2),
    ("gpl", "gnu general public license", 2),
    ("lgpl", "gnu lesser general public license", 3),
    ("mit", "permission is hereby granted free of charge", 4),
    ("mit", "released under the mit license", 3),
    ("mpl", "mozilla public license", 2),
    ("reserved", "all rights reserved", 1),
)
# Bytes that separate words become spaces, A-Z become a-z; bytes of other letters stay.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def seeds(notice: str, errors: int) -> Iterator[tuple[str, int]]:
    """``errors + 1`` pieces of a notice with their offsets."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield notice[start:end], start


class NoticeFinder:
    """Places of the exact phrases and spans of the notices in one text."""

    def __init__(self) -> None:
        import ahocorasick
        import regex

        found: dict[str, list[tuple[int, int]]] = {f" {phrase} ": [(-1, i)] for i, phrase in enumerate(PHRASES)}
        for i, (_, notice, errors) in enumerate(NOTICES):
            for piece, offset in seeds(notice, errors):
                found.setdefault(piece, []).append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()
        self.labels = list(PHRASES.values())
        self.patterns = [regex.compile(rf"(?b)\b(?:{notice}){{e<={errors}}}\b") for _, notice, errors in NOTICES]

    def scan(self, text: str) -> tuple[int, list[dict], list[dict]]:
        """Number of words, exact places (label, word) and notice spans (label, word, words, errors)."""
        words = text.encode().translate(WORD_BYTES).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        places, windows = [], {}
        for end, (length, uses) in self.automaton.iter(line):
            for notice, offset in uses:
                if notice < 0:
                    places.append((end - length + 1, self.labels[offset]))
                    continue
                _, wanted, errors = NOTICES[notice]
                start = end - length + 1 - offset
                held, window = windows.setdefault(notice, []), [max(0, start - errors - 1), start + len(wanted) + errors + 1]
                if held and window[0] <= held[-1][1]:
                    held[-1] = [min(held[-1][0], window[0]), max(held[-1][1], window[1])]
                else:
                    held.append(window)
        spans = []
        for notice, held in windows.items():
            for start, end in held:
                for match in self.patterns[notice].finditer(line, start, min(end, len(line))):
                    spans.append((match.start(), match.end(), NOTICES[notice][0], sum(match.fuzzy_counts), notice))
        if not places and not spans:
            return len(words), [], []
        before = np.cumsum(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
        exact = [{"label": label, "word": int(before[at]) - 1} for at, label in sorted(places)]
        fuzzy = [
            {
                "label": label,
                "word": int(before[start]) - 1,
                "words": int(before[end - 1] - before[start]) + 1,
                "similarity": 1 - errors / len(NOTICES[notice][1]),
            }
            for start, end, label, errors, notice in sorted(spans)
        ]
        return len(words), exact, fuzzy


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan every whole text for license phrases and notices.

    Returns ``doc_id``, ``n_words``, ``places`` (each exact phrase: label, first word) and ``notices`` (each notice
    found: label, first word, number of words, similarity from 0 to 1). Words are runs of letters and digits, A-Z in
    lower case, counted from 0. Null and empty texts have no words; repeated rows are scanned each by itself.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder()
        for batch in batches:
            found = [finder.scan(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{c: [f[i] for f in found] for i, c in enumerate(columns)}})

    columns = ("n_words", "places", "notices")
    return texts(docs).mapInPandas(
        scan,
        "doc_id long, n_words long, places array<struct<label: string, word: long>>, "
        "notices array<struct<label: string, word: long, words: long, similarity: double>>",
    )


def license_labels(scanned: DataFrame) -> DataFrame:
    """One line per document: number and range of exact places, the labels, and a score (1 for an exact phrase)."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0))).alias("score"),
    )
