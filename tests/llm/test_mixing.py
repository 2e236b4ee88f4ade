"""The mix reaches its targets, repeats no document more than twice and splits quotas exactly."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.mixing import mix_sources, mixed_documents, shard_quotas, targets

SCHEMA = "doc_id long, text string, source string, size int"


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=12))
@settings(max_examples=60, deadline=None)
def test_targets_share_the_total(sizes):
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    got = targets(sizes, weights, 1.5 * sum(sizes))
    assert abs(sum(got) - 1.5 * sum(sizes)) < 1e-6 * (1 + sum(sizes))
    assert all(g <= 2 * s + 1e-9 for g, s in zip(got, sizes, strict=True))
    free = {round(g / w, 6) for g, w, s in zip(got, weights, sizes, strict=True) if g < 2 * s - 1e-6}
    assert len(free) <= 1


def test_shard_quotas_add_up():
    quotas = np.array([100, 7, 0, 31])
    parts = [shard_quotas(quotas, 5, k, 3) for k in range(5)]
    assert (sum(parts) == quotas).all()
    assert max(p.sum() for p in parts) - min(p.sum() for p in parts) <= 3


def rows():
    # Made-up documents; one source is a third of them, one has a single long document, some texts are null.
    out = [(i, "w " * (i % 50), "abcdef"[min(i % 8, 5)], 0) for i in range(900)]
    out += [(900, "long " * 4000, "one", 0), (901, None, None, 0), (902, "null source here", None, 0), (None, "x", "a", 0)]
    return out


def test_documents_and_sources(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    mixed = mix_sources(df, blocks=32, shards=5).select("doc_id", "source", "mix.*").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(903))
    sums = defaultdict(int)
    for r in mixed:
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(d.words for d in r.draws)
        sums[r.source] += r.taken
    for r in mixed:
        assert abs(sums[r.source] - r.target) <= 0.02 * r.target + 40
    again = mix_sources(df.repartition(7), blocks=32, shards=5).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    out = mixed_documents(df, blocks=32, shards=5)
    assert out.columns == df.columns
    taken = mix_sources(df, blocks=32, shards=5, whole=True).agg(F.sum("mix.taken")).first()[0]
    assert sum(len(r.text.split()) for r in out.collect()) == taken


def test_shards_draw_every_source_alike(spark):
    # Made-up documents with one word each, so that every block that is taken shows up in one shard.
    df = spark.createDataFrame([(i, "w", "ab"[i % 2], 0) for i in range(4000)], SCHEMA)
    draws = mix_sources(df, blocks=64, shards=4, whole=True).select("doc_id", "source", F.explode("mix.draws").alias("draw"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(64)).alias("block")
    drawn = [(r.source, r.block, r.draw.shard) for r in draws.select("source", block, "draw").collect()]
    shards_of = defaultdict(set)
    for source, number, shard in drawn:
        shards_of[source, number].add(shard)
    assert all(1 <= len(shards) <= 2 for shards in shards_of.values())
    sizes = [sum(shard == k for *_, shard in drawn) for k in range(4)]
    assert sum(sizes) == len(drawn) and max(sizes) < 1.3 * min(sizes)


def test_mixed_texts_are_whole(spark):
    # Made-up documents in few blocks, so that the last block of a source holds many.
    rows = [(i, f"text  {i}\n" + "w " * (i % 50), "abc"[i % 3], 0) for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA)
    texts, sums = {r[0]: r[1] for r in rows}, defaultdict(int)
    for r in mixed_documents(df, blocks=4, shards=5).collect():
        assert r.text == texts[r.doc_id]
        sums[r.source] += len(r.text.split())
    targets_of = {r.source: r.target for r in mix_sources(df, blocks=4, shards=5).select("source", "mix.target").collect()}
    assert all(-1 <= sums[source] - target <= 52 for source, target in targets_of.items())


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixed_documents(spark.createDataFrame([(1, None, None, 1)], SCHEMA)).count() == 0
