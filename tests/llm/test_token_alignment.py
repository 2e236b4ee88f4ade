"""Token alignment against comparing all pairs of tokens, with the vocabularies' own libraries."""

import os
import random
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from starloom.llm.token_alignment import align_tokenizers


def letters_of_bytes():
    """The printable letters that stand for bytes in the byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + at): b for at, b in enumerate(rest)}


def spans(tokens):
    start, found = 0, []
    for i, data in tokens:
        found.append((i, start, start + len(data)))
        start += len(data)
    return found


def plain(texts):
    """All rows' results, from comparing every token of the one side with every token of the other."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte, rows = letters_of_bytes(), []
    for text in texts:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = f" {text}".encode()
        if not text or b"".join(d for _, d in a) != whole or b"".join(d for _, d in b) != whole:
            rows.append(None)
            continue
        a, b = spans(a), spans(b)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (a, b))
            for start, end in zip([0, *ends], ends)
        ]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        rows.append((len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest()))
    docs = Counter(pair for row in rows if row for pair in set(row[3]))
    best = {i: max(n for (k, _), n in docs.items() if k == i) for i, _ in docs}
    return [
        (*row[:3], len(row[3]), sum(docs[p] == best[p[0]] for p in row[3]), sum(docs[p] for p in row[3]), row[4]) if row else (0, 0, 0, 0, 0, 0, "")
        for row in rows
    ]


def test_equals_comparing_all_tokens(spark):
    chance = random.Random(4)
    words = ["the", "thanhaat", "naïve", "Straße", "coöperate", "<|endoftext|>", "</s>", "日本語", "😀", "x=1;", "aaaaaaa", "12345", "can't", "\t", "\n\n", "  ", "İ", "é"]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 12))) for _ in range(60)]
    texts += [None, "", " ", "▁odd", "a\u0000b", "the", "the", "é", "x" * 3000, " leading", "trailing "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "of thousands"), (1, "of thousands"), (None, "of")], "doc_id int, text string")
    found = align_tokenizers(docs).collect()
    assert len(found) == 2 and found[0] == found[1] and found[0]["count_sum"] == 2 * found[0]["n_links"]
    assert align_tokenizers(docs.limit(0)).count() == 0
