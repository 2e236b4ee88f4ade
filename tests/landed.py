"""Build small landed tables in a temporary folder, as the jobs read them.

Every order, buyer, shipment and settlement built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import SparkSession

from starloom.schemas import landed_schema
from starloom.sources.landed import TABLES, table_path

T0 = dt.datetime(2026, 1, 10, 12, 0, tzinfo=dt.timezone.utc)


def D(x) -> decimal.Decimal:
    return decimal.Decimal(str(x))


def _fill(schema, row: dict) -> tuple:
    unknown = set(row) - set(schema.fieldNames())
    if unknown:
        raise KeyError(f"unknown fields {unknown}")
    return tuple(row.get(f) for f in schema.fieldNames())


def write_tables(spark: SparkSession, tables: dict[str, list[dict]], root: str | None = None) -> str:
    """Write the given rows (every other landed table empty) and return the folder."""
    root = root or tempfile.mkdtemp(prefix="landed-")
    for name in TABLES:
        schema = landed_schema(name)
        rows = [_fill(schema, r) for r in tables.get(name, [])]
        path = table_path(root, name)
        if os.path.exists(path):
            raise FileExistsError(path)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return root


def ml_order(
    oid: str,
    store: str = "s1",
    page_seq: int = 1,
    position: int = 0,
    landed_at=T0,
    date_created: str | None = "2026-04-20T10:00:00.000-00:00",
    status: str = "paid",
    total=None,
    paid=None,
    buyer=None,
    shipping=None,
    items=None,
    fees=None,
) -> dict:
    return {
        "id": oid,
        "store": store,
        "page_seq": page_seq,
        "position": position,
        "landed_at": landed_at,
        "date_created": date_created,
        "date_last_updated": date_created,
        "status": status,
        "total_amount": None if total is None else D(total),
        "paid_amount": None if paid is None else D(paid),
        "buyer": buyer,
        "shipping": shipping,
        "order_items": items,
        "fee_details": fees,
    }


def ml_line(item_id, sku=None, title=None, ltype=None, qty=1, price=0, sale_fee=None) -> dict:
    return {
        "item": {"id": item_id, "seller_sku": sku, "title": title, "listing_type_id": ltype},
        "quantity": None if qty is None else D(qty),
        "unit_price": None if price is None else D(price),
        "sale_fee": None if sale_fee is None else D(sale_fee),
    }


def fee(kind, amount) -> dict:
    return {"type": kind, "amount": None if amount is None else D(amount)}


def shipment(sid, store="s1", status=200, base=None, lst=None, landed_at=T0) -> dict:
    return {
        "shipment_id": sid,
        "store": store,
        "landed_at": landed_at,
        "http_status": status,
        "base_cost": None if base is None else D(base),
        "list_cost": None if lst is None else D(lst),
    }


def shopee_detail(
    sn, store="s1", page_seq=1, position=0, landed_at=T0, error="", create_time=1714000000, status="COMPLETED",
    total=None, buyer_id=None, buyer_name=None, items=None,
) -> dict:
    return {
        "order_sn": sn,
        "store": store,
        "page_seq": page_seq,
        "position": position,
        "landed_at": landed_at,
        "page_error": error,
        "create_time": create_time,
        "update_time": create_time,
        "order_status": status,
        "total_amount": total,
        "buyer_user_id": buyer_id,
        "buyer_username": buyer_name,
        "item_list": items,
    }


def shopee_item(item_id, sku=None, name=None, qty=1, price=0) -> dict:
    return {
        "item_id": item_id,
        "item_sku": sku,
        "item_name": name,
        "model_quantity_purchased": None if qty is None else D(qty),
        "model_discounted_price": None if price is None else D(price),
    }


def listed(sn, store="s1", page_seq=1, position=0, landed_at=T0) -> dict:
    return {
        "order_sn": sn,
        "store": store,
        "page_seq": page_seq,
        "position": position,
        "landed_at": landed_at,
        "window_from": 0,
        "window_to": 1,
    }


def escrow(sn, store="s1", landed_at=T0, error="", income=None, payment=None) -> dict:
    fields = [
        "commission_fee", "seller_transaction_fee", "service_fee", "actual_shipping_fee", "fbs_fee",
        "order_ams_commission_fee", "buyer_total_amount",
    ]
    inc = None if income is None else {f: (None if income.get(f) is None else D(income[f])) for f in fields}
    pay = None if payment is None else {"buyer_total_amount": D(payment)}
    return {
        "order_sn": sn, "store": store, "landed_at": landed_at, "error": error,
        "order_income": inc, "buyer_payment_info": pay,
    }
