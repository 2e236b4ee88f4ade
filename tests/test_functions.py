"""Scalar column functions: SKU normalisation, widths, number and date parsing."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from starloom.functions import (
    cursor_text,
    epoch_to_utc,
    id_to_long,
    iso_date_prefix,
    map_first_present,
    normalize_sku,
    parse_cost_comma,
    parse_cost_point,
    parse_iso_timestamp,
    truncate_text,
    utc_date,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_normalize_sku_cases(spark):
    cases = {
        "1010003.0": "1010003",
        "  ABC  ": "ABC",
        "\tXYZ\n": "XYZ",
        "AB-123": "AB-123",
        "PROD.5.X": "PROD.5.X",
        "12.0.0": "12.0",
        "007": "007",
        "a b": "a b",
        " 12 ": "12",
        "": "",
    }
    for raw, want in cases.items():
        assert one(spark, normalize_sku, raw) == want, raw


def test_normalize_sku_is_idempotent_unless_it_ends_in_dot_zero(spark):
    for raw in ["12.0.0", " 5.0 ", "abc", "x.0.0.0"]:
        once = one(spark, normalize_sku, raw)
        twice = one(spark, normalize_sku, once)
        assert (once == twice) == (not once.endswith(".0"))


def test_truncate_text(spark):
    assert one(spark, lambda c: truncate_text(c, 3), "abcdefgh") == "abc"
    assert one(spark, lambda c: truncate_text(c, 5), None) == ""
    assert one(spark, lambda c: truncate_text(c, 5), "ab") == "ab"
    assert one(spark, lambda c: truncate_text(c, 3), 12345, "bigint") == "123"
    assert one(spark, lambda c: truncate_text(c, 2), "ãéí") == "ãé"


def test_parse_cost_with_decimal_comma(spark):
    assert one(spark, parse_cost_comma, "12,5") == decimal.Decimal("12.5000")
    assert one(spark, parse_cost_comma, " -3,25 ") == decimal.Decimal("-3.2500")
    for bad in ["1.234,56", "R$ 9,9", "sem custo", "", "-", None]:
        assert one(spark, parse_cost_comma, bad) is None, bad


def test_parse_cost_point_only(spark):
    assert one(spark, parse_cost_point, "12.50") == decimal.Decimal("12.5000")
    assert one(spark, parse_cost_point, "12,50") is None


def test_parse_iso_timestamp_forms(spark):
    utc = dt.timezone.utc
    ok = {
        "2026-04-20T23:30:00.000-04:00": dt.datetime(2026, 4, 21, 3, 30, tzinfo=utc),
        "2026-04-20T10:00:00-03:00": dt.datetime(2026, 4, 20, 13, 0, tzinfo=utc),
        "2026-04-20T10:00:00.123456": dt.datetime(2026, 4, 20, 10, 0, 0, 123456, tzinfo=utc),
        "2026-04-20T10:00:00.5-00:00": dt.datetime(2026, 4, 20, 10, 0, 0, 500000, tzinfo=utc),
        "2026-04-20": dt.datetime(2026, 4, 20, tzinfo=utc),
    }
    df = spark.createDataFrame([(k,) for k in ok], "v string")
    got = {
        r["v"]: r["t"]
        for r in df.select("v", F.unix_micros(parse_iso_timestamp(F.col("v"))).alias("t")).collect()
    }
    for text, want in ok.items():
        assert got[text] == int(want.timestamp() * 1_000_000), text
    for bad in ["", " 2026-04-20", "2026-04-20T10:00", "2026-13-01", "20/04/2026", "2026-04-20T10:00:00Z"]:
        assert one(spark, parse_iso_timestamp, bad) is None, bad


def test_fee_date_is_local_to_the_offset(spark):
    assert one(spark, iso_date_prefix, "2026-04-20T23:30:00.000-04:00") == dt.date(2026, 4, 20)


def test_epoch_to_utc_and_utc_date(spark):
    assert one(spark, epoch_to_utc, 0, "bigint") is None
    assert one(spark, epoch_to_utc, None, "bigint") is None
    assert one(spark, lambda c: utc_date(epoch_to_utc(c)), 1714000000, "bigint") == dt.date(2024, 4, 24)


def test_id_to_long(spark):
    assert one(spark, id_to_long, None) == 0
    assert one(spark, id_to_long, "") == 0
    assert one(spark, id_to_long, "0") == 0
    assert one(spark, id_to_long, "999") == 999
    assert one(spark, id_to_long, "abc") is None


def test_first_present_keeps_a_present_zero_or_null(spark):
    df = spark.createDataFrame(
        [({"impressions": "0", "prints": "9"},), ({"prints": "9"},), ({"impressions": None},), ({},)],
        "m map<string,string>",
    )
    got = [r[0] for r in df.select(map_first_present("m", ["impressions", "prints"], F.lit("0"))).collect()]
    assert got == ["0", "9", None, "0"]


def test_cursor_text(spark):
    ts = dt.datetime(2026, 3, 1, 12, 34, 56, tzinfo=dt.timezone.utc)
    assert one(spark, cursor_text, ts, "timestamp") == "2026-03-01T12:34:56.000-00:00"
