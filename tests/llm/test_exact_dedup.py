"""Exact duplicates against a plain grouping of normalised texts, and filters against plain counts."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from starloom.llm.exact_dedup import exact_duplicates, merge_slices, partition_filter

# Made-up texts: copies that differ only in white space, null, empty, repeated ids, a long text.
ROWS = [
    (1, "a  b\nc", 7),
    (2, "a b c", 7),
    (3, None, None),
    (4, "", 1),
    (5, "a b c", 1),
    (6, "a\t\x0bb c", 1),
    (7, " a b c", 1),
    (8, "word " * 30000, 1),
    (9, "word\n" * 30000, 1),
    (10, "alone", 2),
    (10, "alone", 2),
    (None, "a b c", 3),
]
SCHEMA = "doc_id long, text string, keep_id int"


def test_matches_plain_grouping(spark):
    got = sorted(tuple(r) for r in exact_duplicates(spark.createDataFrame(ROWS, SCHEMA).repartition(3)).collect())
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        if i is not None:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = [
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    ]
    assert got == sorted(want)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_merge_without_loss():
    import pandas as pd

    rng = np.random.default_rng(1)
    parts = [rng.integers(-(2**63), 2**63 - 1, 500) for _ in range(3)]
    parts[1][:40] = parts[0][:40]
    parts[2][:9] = parts[2][10]
    rows = pd.concat([x for p in parts for x in partition_filter(4)(iter([pd.DataFrame({"fingerprint": p})]))])
    got = pd.concat([merge_slices(4)(g) for _, g in rows.groupby("slice")])["fingerprint"]
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert sorted(got) == sorted(values[counts > 1])
