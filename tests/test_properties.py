"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import normalize_sku, parse_cost_comma, parse_cost_point, truncate_text

ALPHABET = st.sampled_from(list("0123456789.,-+ aZéÃ\t\n\r\x0b\x0c\x1c  　x"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def py_normalize(s: str) -> str:
    return re.sub(r"\.0$", "", s.strip())


def py_decimal(s: str):
    if not NUMBER.fullmatch(s):
        return None
    try:
        return Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def evaluate(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_normalize_sku_matches_strip_then_one_suffix(spark, values):
    assert evaluate(spark, values, normalize_sku) == [py_normalize(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(TEXTS, st.integers(min_value=1, max_value=8))
def test_truncate_text_matches_slicing(spark, values, n):
    assert evaluate(spark, values, lambda c: truncate_text(c, n)) == [v[:n] if v else "" for v in values]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_cost_parsing_matches_decimal_rules(spark, values):
    sheet = evaluate(spark, values, parse_cost_comma)
    point = evaluate(spark, values, parse_cost_point)
    assert sheet == [py_decimal(v.strip().replace(",", ".")) for v in values]
    assert point == [py_decimal(v.strip()) for v in values]
