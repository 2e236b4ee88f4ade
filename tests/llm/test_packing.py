"""Packing: pieces rebuild every document's ids, sequences have no gaps and little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import TOKENIZER, pack_documents, pack_lengths, packed_sequences, word_tokenizer

SCHEMA = "doc_id long, text string, length int, part string"
# Made-up texts with odd white space, other scripts, markup of special tokens, repeats, nulls.
TEXTS = ["", None, "Hello  World\n\tagain", "don't <|endoftext|> stop\x1cnow here", "Ünï ΣΑΣ 漢字 é", "a " * 3000, "same text"]


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), min_size=1))
@settings(max_examples=80, deadline=None)
def test_patterns_hold_every_length(histogram):
    held = defaultdict(int)
    for pattern, count in pack_lengths(histogram, 64):
        assert sum(pattern) <= 64 and count > 0
        for length in pattern:
            held[length] += count
    assert held == histogram


def test_round_trip(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], i, "x") for i in range(60)] + [(6, "same text", 1, "y"), (None, "no id", 1, "y")]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), size=256, keep_ids=True)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    pieces = got.collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 and p.length == len(p.ids)
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text, *_ in rows[:60]:
        if i == 6:
            continue  # packed twice, as its row repeats
        ids = [x for p in sorted(docs[i], key=lambda p: p.start) for x in p.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert docs[i][0].doc_tokens == len(ids)
    assert len(docs[6]) == 2 and None not in docs
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(p.length for p in pieces) > 0.9 * 256 * (len(sequences) - 1)
    whole = {r.sequence_id: len(r.ids) for r in packed_sequences(got).collect()}
    assert whole == {s: sum(n for _, n in held) for s, held in sequences.items()}


def test_ids_equal_the_untouched_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    plain, words = Tokenizer.from_file(path), word_tokenizer(path)
    chance = random.Random(6)
    parts = ["the", "Than", "İ", "Σ", "ΑΣ", "é", "e\u0301", "Å", "ß", "한", "\u1112\u1161", "!", ".", ",", "'s", "9", " ", "  ", "\n", "\t",
             "\u00a0", "\0", "<|endoftext|>", "<|", "😀", "_", "ǅ", "ª", "ﬁ"]
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 8)))
        assert np.frombuffer(words.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
