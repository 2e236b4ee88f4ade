"""Scalar ``Column -> Column`` functions."""

from starloom.functions.columns import (
    cursor_text,
    dec_sum,
    epoch_to_utc,
    fee_id,
    first_truthy,
    id_to_long,
    iso_date_prefix,
    map_first_present,
    map_get,
    map_nonempty,
    money,
    normalize_sku,
    parse_cost_comma,
    parse_cost_point,
    parse_date_text,
    parse_decimal,
    parse_iso_timestamp,
    strip_space,
    text_to_long,
    truncate_text,
    utc_date,
    utc_month,
)

__all__ = [
    "cursor_text",
    "dec_sum",
    "epoch_to_utc",
    "fee_id",
    "first_truthy",
    "id_to_long",
    "iso_date_prefix",
    "map_first_present",
    "map_get",
    "map_nonempty",
    "money",
    "normalize_sku",
    "parse_cost_comma",
    "parse_cost_point",
    "parse_date_text",
    "parse_decimal",
    "parse_iso_timestamp",
    "strip_space",
    "text_to_long",
    "truncate_text",
    "utc_date",
    "utc_month",
]
