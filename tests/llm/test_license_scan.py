"""Exact phrases against a plain search over words; notices with typing errors."""

import re

from starloom.llm.license_scan import PHRASES, license_labels, scan_licenses

SCHEMA = "doc_id long, text string, labels string"
# Made-up texts.
TEXTS = [
    "Licensed under CC BY-NC 4.0. cc by cc by",
    "ALL rights, reserved! GNU General Public License",
    "accc by general public licenses all rights",
    "Released undr the MIT Licence.",
    "éall rights reserved all rights reserved é",
    "",
    None,
    "plain words " * 20000 + "all-rights-reserved",
    "the apache helicopter is not licensed",
]


def test_exact_places(spark):
    rows = license_labels(scan_licenses(spark.createDataFrame(list(enumerate(TEXTS, 1)) + [(None, "x")], "doc_id long, text string")))
    got = {r.doc_id: r for r in rows.collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS, 1):
        lower = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [
            (at, label)
            for phrase, label in PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert r.first_word == (min(places)[0] if places else None) and r.last_word == (max(places)[0] if places else None)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_with_errors(spark):
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect()}
    assert [(n.label, n.word, n.words) for n in got[3].notices] == [("mit", 0, 5)]
    assert 0.9 < got[3].notices[0].similarity < 1
    assert not got[8].notices and not got[5].notices


def test_empty_table(spark):
    assert license_labels(scan_licenses(spark.createDataFrame([], SCHEMA))).count() == 0
