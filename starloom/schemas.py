"""Explicit schemas: the landed API records and the star tables.

Landed records keep ids as text and money as ``decimal(18,4)`` because either
may arrive quoted or unquoted. Star tables store money as ``decimal(18,2)``,
rounded half up once. Every star key also carries ``store``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY_IN = "decimal(18,4)"
MONEY = "decimal(18,2)"

# Landed tables, one per API endpoint. Paged tables carry (page_seq, position):
# within a store a higher pair landed later, and equal pairs are exact copies.
LANDED_DDL = {
    "ml_order_records": (
        "id string, store string, page_seq bigint, position int, landed_at timestamp, "
        "date_created string, date_last_updated string, status string, "
        f"total_amount {MONEY_IN}, paid_amount {MONEY_IN}, "
        "buyer struct<id: string, nickname: string>, shipping struct<id: string>, "
        "order_items array<struct<item: struct<id: string, seller_sku: string, title: string, "
        f"listing_type_id: string>, quantity: {MONEY_IN}, unit_price: {MONEY_IN}, sale_fee: {MONEY_IN}>>, "
        f"fee_details array<struct<type: string, amount: {MONEY_IN}>>"
    ),
    "ml_shipments": (
        f"shipment_id string, store string, landed_at timestamp, http_status int, "
        f"base_cost {MONEY_IN}, list_cost {MONEY_IN}"
    ),
    "shopee_order_list": (
        "order_sn string, store string, page_seq bigint, position int, landed_at timestamp, "
        "window_from bigint, window_to bigint"
    ),
    "shopee_order_details": (
        "order_sn string, store string, page_seq bigint, position int, landed_at timestamp, "
        "page_error string, create_time bigint, update_time bigint, order_status string, "
        "total_amount string, buyer_user_id string, buyer_username string, "
        "item_list array<struct<item_id: string, item_sku: string, item_name: string, "
        f"model_quantity_purchased: {MONEY_IN}, model_discounted_price: {MONEY_IN}>>"
    ),
    "shopee_escrow": (
        "order_sn string, store string, landed_at timestamp, error string, "
        f"order_income struct<commission_fee: {MONEY_IN}, seller_transaction_fee: {MONEY_IN}, "
        f"service_fee: {MONEY_IN}, actual_shipping_fee: {MONEY_IN}, fbs_fee: {MONEY_IN}, "
        f"order_ams_commission_fee: {MONEY_IN}, buyer_total_amount: {MONEY_IN}>, "
        f"buyer_payment_info struct<buyer_total_amount: {MONEY_IN}>"
    ),
    "cost_lists": "row_num bigint, store string, source string, sku string, cost string",
    "ad_campaigns": "campaign_id string, store string, channel_id int, campaign_name string, landed_at timestamp",
    "ad_metric_records": (
        "campaign_id string, store string, page_seq bigint, position int, channel_id int, "
        "request_from date, request_to date, landed_at timestamp, fields map<string, string>"
    ),
    "ad_account_metrics": (
        "request_date date, store string, advertiser_id string, landed_at timestamp, fields map<string, string>"
    ),
    "billing_periods": "period_key string, store string, billing_group string, landed_at timestamp",
    "billing_charges": (
        "period_key string, store string, page_seq bigint, position int, source string, "
        f"billing_group string, landed_at timestamp, charge_type string, label string, amount {MONEY_IN}"
    ),
}

# Star tables. Keys are listed in STAR_KEYS; every table is partitioned by store.
STAR_DDL = {
    "customers": "store string, customer_id bigint, nickname string, full_name string",
    "products": f"store string, product_id string, sku string, description string, unit_cost {MONEY}",
    "channels": "store string, channel_id int, channel_name string",
    "listings": "store string, listing_id string, channel_id int, sku string, title string, listing_type string",
    "sales_orders": (
        "store string, order_id string, channel_id int, customer_id bigint, created_at timestamp, "
        f"status string, goods_amount {MONEY}, buyer_paid {MONEY}, origin string"
    ),
    "order_items": (
        f"store string, channel_id int, order_id string, listing_id string, quantity bigint, unit_price {MONEY}"
    ),
    "order_fees": (
        "store string, fee_id string, order_id string, channel_id int, fee_date date, "
        f"category string, amount {MONEY}"
    ),
    "ad_metrics": (
        "store string, metric_date date, campaign_id string, campaign_name string, "
        f"impressions bigint, clicks bigint, cost {MONEY}, revenue {MONEY}"
    ),
    "operating_costs": f"store string, metric_date date, cost_type string, amount {MONEY}",
}

STAR_KEYS = {
    "customers": ["store", "customer_id"],
    "products": ["store", "product_id"],
    "channels": ["store", "channel_id"],
    "listings": ["store", "listing_id"],
    "sales_orders": ["store", "channel_id", "order_id"],
    "order_items": ["store", "channel_id", "order_id", "listing_id"],
    "order_fees": ["store", "channel_id", "order_id", "category"],
    "ad_metrics": ["store", "metric_date", "campaign_id"],
    "operating_costs": ["store", "metric_date", "cost_type"],
}

# Column widths of the star tables' text columns (characters).
WIDTHS = {
    "nickname": 100,
    "full_name": 255,
    "product_id": 50,
    "sku": 100,
    "description": 255,
    "title": 255,
    "listing_type": 50,
    "campaign_name": 255,
    "cost_type": 100,
}


def landed_schema(name: str) -> StructType:
    """The declared schema of a landed table."""
    return StructType.fromDDL(LANDED_DDL[name])


def star_schema(name: str) -> StructType:
    """The schema of a star table."""
    return StructType.fromDDL(STAR_DDL[name])
