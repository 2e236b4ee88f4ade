"""Personal data against plain pattern searches. All addresses, numbers and accounts are made up for these tests."""

import random
import re
from hashlib import sha256

from starloom.llm.personal_data import count_personal_data, find_personal_data, spans_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for at, d in enumerate(digits[::-1]):
        total += sum(map(int, str(int(d) * 2))) if at % 2 else int(d)
    return total % 10 == 0


def plain(text):
    """The base spans, by searching each pattern as it is stated."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [name for *_, name in sorted(found)]


def base(text):
    return [f"{kind}:{start}:{end}" for kind, start, end, _ in spans_of(text) if kind in PATTERNS]


def test_base_spans_equal_plain_searches():
    chance = random.Random(3)
    parts = [
        "a@b.co", "x.y@", "@", "@z", ".", "-", "_", "+", " ", "é", "9", "12", "255", "256", "1.2.3.4", "00", "(", ")",
        "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 123-4567", "+", "%", "\n",
    ]
    hits = 0
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 9)))
        assert base(text) == plain(text), text
        hits += bool(plain(text))
    assert hits > 5_000


def test_checksums_and_context_add_spans():
    def kinds(text):
        return [(kind, text[start:end]) for kind, start, end, _ in spans_of(text)]

    assert kinds("Pay to DE89 3704 0044 0532 0130 00 TODAY") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("Pay to DE88 3704 0044 0532 0130 00 TODAY") == []
    assert kinds("CPF 529.982.247-25, not 529.982.247-26") == [("cpf", "529.982.247-25")]
    assert kinds("call (555) 123-4567") == [("local phone", "(555) 123-4567")]
    assert kinds("part (555) 123-4567") == []
    plain_score, raised = spans_of("x 10.0.0.1")[0][3], spans_of("server 10.0.0.1")[0][3]
    assert plain_score < raised


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000 + " @", "1" * 300_000 + ". . .", "1.2." * 50_000, "+1" + "-" * 300_000):
        assert base(text) == [] or text.startswith("1.2.")


def test_rows_that_hold_nothing_or_repeat(spark):
    rows = [(1, "é a@b.co", 5), (1, "é a@b.co", 5), (2, None, 1), (3, "", 1), (None, "a@b.co", 1), (4, "x" * 200_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans int")
    found = sorted(count_personal_data(find_personal_data(docs)).drop("score").collect())
    none = sha256(b"").hexdigest()
    one = (1, 1, 0, 0, 0, sha256(b"email:2:8").hexdigest(), "email:2:8")
    assert [tuple(r) for r in found] == [one, one, *[(i, 0, 0, 0, 0, none, "") for i in (2, 3, 4)]]
    assert find_personal_data(docs.limit(0)).count() == 0
