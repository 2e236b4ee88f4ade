"""Conversation repair against all edits of short conversations. All turns are made up for these tests."""

from hashlib import sha256
from itertools import product
import random
import re

from starloom.llm import conversation_repair
from starloom.llm.conversation_repair import repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Cost, initials and text of the cheapest repair, among all edits with up to three insertions."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("must go" if not body or (role, text) in seen else "" if body[-1] in ".!?" else "cut off")
        seen.add((role, text))
    found = []

    def extend(at, cost, audit, lines, inserted):
        if at == len(turns) and SOUND.fullmatch("".join(line[:1] for line in lines)):
            found.append((cost, audit, "\n".join(lines)))
        if inserted < 3:
            for role in ("user", "assistant"):
                extend(at, cost + 5, audit + "I", [*lines, f"{role}:"], inserted + 1)
        if at < len(turns):
            role, text = turns[at]
            extend(at + 1, cost + 2, audit + "D", lines, inserted)
            if faults[at] != "must go":
                more = 5 if faults[at] else 0
                extend(at + 1, cost + more, audit + "K", [*lines, f"{role}:{text}"], inserted)
                for other in ("user", "assistant"):
                    extend(at + 1, cost + more + 1, audit + "R", [*lines, f"{other}:{text}"], inserted)

    extend(0, 0, "", [], 0)
    return min(found)


def repaired(spark, rows):
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    return {r["conv_id"]: r for r in found.collect()}


def test_equals_the_cheapest_of_all_edits(spark):
    chance = random.Random(5)
    talks = [list(t) for n in range(1, 3) for t in product(product(["system", "user", "assistant"], ["Yes.", "and", " "]), repeat=n)]
    talks += [[(chance.choice(["system", "user", "assistant", "tool"]), chance.choice(["a.", "b!", "c?", "d", ""])) for _ in range(4)] for _ in range(40)]
    rows = [(i, t, role, text) for i, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    found = repaired(spark, rows)
    for i, talk in enumerate(talks):
        cost, audit, text = cheapest(talk)
        assert (found[i]["cost"], found[i]["audit"]) == (cost, audit), talk
        assert found[i]["repaired_sha256"] == sha256(text.encode()).hexdigest(), talk


def test_pieces_give_the_same_repair_as_the_whole():
    chance = random.Random(2)
    for n in (1, 5, 30, 60):
        turns = [(chance.choice(["system", "user", "assistant"]), chance.choice(["a.", "b", "c!", ""]), chance.random() < 0.1) for _ in range(n)]
        results = []
        for piece in (3, 7, 1000):
            conversation_repair.PIECE, before = piece, conversation_repair.PIECE
            talk = conversation_repair.Conversation(1)
            for at, turn in enumerate(turns):
                talk.add(at, *turn)
            results.append(talk.row())
            conversation_repair.PIECE = before
        assert results[0] == results[1] == results[2]


def test_faults_gaps_and_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 4, "assistant", None), (1, None, "system", "Be kind."),
        (2, None, None, None), (None, 1, "user", "Nobody's."), (3, 2, "user", "And then"), (3, 3, "assistant", "Well."),
    ]
    found = repaired(spark, rows)
    assert set(found) == {1, 2, 3}
    assert tuple(found[1])[1:8] == (3, 1, 1, 0, 1, 6, "RRDD")
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 2, "D", sha256(b"").hexdigest())
    assert tuple(found[3])[1:8] == (0, 0, 0, 1, 0, 4, "DD")
    assert repaired(spark, []) == {}
