"""Find personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

Mail and network addresses, card numbers and international phone numbers are always reported when they fit their
pattern and pass their check. Bank accounts, tax numbers and local phone numbers are reported from a score on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import texts

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "cpf", "local phone")
# In these two, a run that no address follows is taken whole, so that long runs are read once, not from every start.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
CPF = re.compile(r"(?<![0-9.-])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20-])[0-9]{3,5}[\x20-][0-9]{4}(?![0-9.-])")
DIGIT = re.compile("[0-9]")
# Characters of a bank account number, by country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BR": 29, "CH": 21, "CZ": 24, "DE": 22, "DK": 18, "ES": 24, "FI": 18, "FR": 27, "GB": 22,
    "GR": 27, "HU": 28, "IE": 22, "IT": 27, "LU": 20, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24,
}
# A kind's score without any context, and words that raise it when they stand shortly before the span.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.8, "iban": 0.9, "cpf": 0.8, "local phone": 0.3}
CONTEXT = {
    "email": r"e-?mail|contact|write to|correo|courriel",
    "ip": r"ip|address|server|host|login",
    "card": r"card|visa|mastercard|credit|debit|tarjeta|carte|karte|cart[ãa]o",
    "phone": r"phone|tel|call|fax|mobile|whatsapp|tel[ée]fono|t[ée]l[ée]phone|telefone?|celular",
    "iban": r"iban|account|bank|cuenta|compte|konto|conta",
    "cpf": r"cpf|tax|contribuinte",
}
CONTEXT["local phone"] = CONTEXT["phone"]
NEARBY = {kind: re.compile(rf"(?<!\w)(?:{words})(?!\w)", re.IGNORECASE) for kind, words in CONTEXT.items()}
REACH, RAISE, ENOUGH = 40, 0.4, 0.5


def digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def luhn(number: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def bank_account(text: str) -> str | None:
    """The part of a text that is a bank account number: as long as its country's are, and 1 modulo 97."""
    length, end = IBAN_LENGTHS.get(text[:2]), 0
    for end, c in enumerate(text, 1):
        length = length and length - (c != " ")
        if length == 0:
            break
    number = text[:end].replace(" ", "")
    if length == 0 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
        return text[:end]
    return None


def tax_number(number: str) -> bool:
    """Whether the two check digits of a Brazilian tax number fit; eleven equal digits are none."""
    for known in (9, 10):
        weighted = sum(int(d) * (known + 1 - at) for at, d in enumerate(number[:known]))
        if weighted * 10 % 11 % 10 != int(number[known]):
            return False
    return len(set(number)) > 1


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of all kinds that pass their checks."""
    if "@" in text:
        yield from (("email", *m.span()) for m in EMAIL.finditer(text) if m[1])
    if not DIGIT.search(text):
        return
    if text.count(".") > 2:
        for m in IP.finditer(text):
            if m[1] and all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                yield "ip", *m.span()
        yield from (("cpf", *m.span()) for m in CPF.finditer(text) if tax_number(digits(m[0])))
    for m in CARD.finditer(text):
        if len(m[0]) > 11 and 12 <= len(number := digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    if "+" in text:
        yield from (("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15)
    for m in IBAN.finditer(text):
        if account := bank_account(m[0]):
            yield "iban", m.start(), m.start() + len(account)
    yield from (("local phone", *m.span()) for m in LOCAL_PHONE.finditer(text))


def spans_of(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of all personal data, by start and then in the order of ``KINDS``.

    Kinds beyond the base ones need a sufficient score, and give way to base spans that they touch.
    """
    found = []
    for kind, start, end in candidates(text):
        near = NEARBY[kind].search(text[max(0, start - REACH) : start])
        score = min(0.99, SCORES[kind] + (RAISE if near else 0))
        if kind in BASE:
            found.append((kind, start, end, score))
        elif score >= ENOUGH and not any(k in BASE and start < e and s < end for k, s, e, _ in found):
            found.append((kind, start, end, score))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of kind, start, end (exclusive) and score.

    Places count code points of the whole text. Null and empty texts have no spans; repeated rows are each reported;
    rows without an id are left out; an empty table gives no rows.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in spans_of(t)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    return texts(docs).mapInPandas(scan, "doc_id long, spans array<struct<kind string, start long, end long, score double>>")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_personal_data(found: DataFrame) -> DataFrame:
    """Counts of the base kinds, the hash of their span list, the list of all spans, and the highest score."""

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(span_list(of_kinds(*BASE)).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )
