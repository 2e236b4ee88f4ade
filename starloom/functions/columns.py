"""``Column -> Column`` helpers shared by every channel and job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python on the workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import MONEY, MONEY_IN

# Surrounding white space as Python's str.strip() sees it: Unicode white space
# plus the ASCII separators 0x1C-0x1F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Accepted ISO-8601 forms: a date, or date and time with an optional 1-6 digit
# fraction and an optional +HH:MM / -HH:MM offset.
ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2})?)?$"
_ISO_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_HAS_OFFSET = r"[+-][0-9]{2}:[0-9]{2}$"

# A signed decimal number written with a point separator.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

MICROS_PER_DAY = 86_400_000_000


def col_of(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space, tabs and newlines included (``trim`` keeps those)."""
    return F.regexp_replace(col_of(c).cast("string"), _EDGE_SPACE, "")


def normalize_sku(c: Column | str) -> Column:
    """Canonical SKU: text, surrounding white space removed, then one trailing ``.0`` removed.

    Case, inner dots, inner spaces and leading zeros are kept, so ``'12.0.0'``
    becomes ``'12.0'`` and ``'007'`` stays ``'007'``.
    """
    return F.regexp_replace(strip_space(c), r"\.0$", "")


def truncate_text(c: Column | str, n: int) -> Column:
    """Empty text for null or empty input, else the first ``n`` characters (code points)."""
    s = col_of(c).cast("string")
    return F.when(s.isNull() | (s == ""), F.lit("")).otherwise(F.substring(s, 1, n))


def first_truthy(*cols: Column, default: Column | None = None) -> Column:
    """First value that is neither null nor zero (``a or b or default``)."""
    parts = [F.nullif(c, F.lit(0)) for c in cols]
    if default is not None:
        parts.append(default)
    return F.coalesce(*parts)


def map_first_present(m: Column | str, keys: list[str], default: Column | None = None) -> Column:
    """Value of the first key present in map ``m``, even when that value is null."""
    m = col_of(m)
    expr = default if default is not None else F.lit(None)
    for k in reversed(keys):
        expr = F.when(F.map_contains_key(m, F.lit(k)), F.try_element_at(m, F.lit(k))).otherwise(expr)
    return expr


def map_get(m: Column | str, key: str) -> Column:
    """Value under ``key``; null when absent."""
    return F.try_element_at(col_of(m), F.lit(key))


def map_nonempty(m: Column | str, key: str) -> Column:
    """Value under ``key`` when it is present, not null and not empty; else null."""
    v = map_get(m, key)
    return F.when(v != "", v)


def parse_decimal(c: Column | str, dtype: str = MONEY_IN) -> Column:
    """Text read as a signed decimal with a point separator; anything else gives null."""
    s = col_of(c).cast("string")
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast(dtype))


def parse_cost_comma(c: Column | str) -> Column:
    """Cost text of a sheet: trimmed, every comma turned into a point, then a decimal.

    ``'12,5'`` gives 12.5, while ``'1.234,56'`` and words give null.
    """
    return parse_decimal(F.replace(strip_space(c), F.lit(","), F.lit(".")))


def parse_cost_point(c: Column | str) -> Column:
    """Cost text of a JSON list: trimmed, read with a point separator only."""
    return parse_decimal(strip_space(c))


def text_to_long(c: Column | str) -> Column:
    """Numeric text as bigint, fractions truncated; null when it is no number."""
    d = parse_decimal(strip_space(c), "decimal(38,6)")
    return d.try_cast("bigint")


def id_to_long(c: Column | str) -> Column:
    """A buyer id as bigint: null, empty or ``'0'`` is the unknown buyer 0; other non-numbers null."""
    s = col_of(c).cast("string")
    return F.when(s.isNull() | (s == "") | (s == "0"), F.lit(0).cast("bigint")).otherwise(s.try_cast("bigint"))


def money(c: Column | str) -> Column:
    """Round half up once to 2 places, as stored."""
    return F.round(col_of(c), 2).cast(MONEY)


def epoch_to_utc(c: Column | str) -> Column:
    """Epoch seconds as a timestamp; zero or null gives null."""
    return F.timestamp_seconds(F.nullif(col_of(c).cast("bigint"), F.lit(0)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "MM")


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text as an instant, its offset applied and no offset meaning UTC.

    Accepted: ``yyyy-MM-dd``, or ``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6
    digit fraction and an optional ``+HH:MM``/``-HH:MM`` offset. Any other
    text (surrounding spaces included) and impossible dates give null.
    """
    s = col_of(c)
    full = (
        F.when(s.rlike(_ISO_DATE_ONLY), F.concat(s, F.lit("T00:00:00+00:00")))
        .when(s.rlike(_ISO_HAS_OFFSET), s)
        .otherwise(F.concat(s, F.lit("+00:00")))
    )
    parsed = F.try_to_timestamp(full, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(s.rlike(ISO_FORM), parsed)


def iso_date_prefix(c: Column | str) -> Column:
    """The date named by the first ten characters of ISO text (local to its offset)."""
    return F.try_to_date(F.substring(col_of(c), 1, 10), "yyyy-MM-dd")


def parse_date_text(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; any other text gives null."""
    s = col_of(c)
    return F.when(s.rlike(_ISO_DATE_ONLY), F.try_to_date(s, "yyyy-MM-dd"))


def cursor_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.000-00:00`` in UTC (session zone must be UTC)."""
    return F.concat(F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit(".000-00:00"))


def fee_id(prefix: str, order_id: Column | str, category: Column | str) -> Column:
    """Text id of a fee row: ``<prefix>-<order>-<category>``."""
    return F.concat_ws("-", F.lit(prefix), col_of(order_id), col_of(category))


def dec_sum(arr: Column, value) -> Column:
    """Exact decimal sum of ``value(x)`` over an array; 0 for a null or empty array."""
    zero = F.lit(0).cast("decimal(28,4)")
    return F.aggregate(
        F.coalesce(arr, F.array()),
        zero,
        lambda acc, x: (acc + F.coalesce(value(x), F.lit(0))).cast("decimal(28,4)"),
    ).cast(MONEY_IN)
