"""Reference SQL for jobs whose result plain SQL can state, over the landed tables as views.

Each statement recomputes a job's result from the flat landed tables with a
different engine (DuckDB) and a different formulation (window ranks instead
of aggregates, unnest instead of array folds), so that tests compare two
independent derivations. Views are named after the landed tables.
"""

import re

# Shared definitions, prefixed to statements that use them.
_CUR_ML = """
cur AS (
  SELECT * FROM ml_order_records
  QUALIFY row_number() OVER (PARTITION BY store, id ORDER BY page_seq DESC, position DESC) = 1
)"""

_CUR_SHP = """
good AS (
  SELECT * FROM shopee_order_details WHERE page_error IS NULL OR page_error = ''
),
lst AS (SELECT DISTINCT store, order_sn FROM shopee_order_list WHERE order_sn <> ''),
cur AS (
  SELECT g.* FROM good g
  WHERE g.order_sn <> '' AND EXISTS (SELECT 1 FROM lst WHERE lst.store = g.store AND lst.order_sn = g.order_sn)
  QUALIFY row_number() OVER (PARTITION BY g.store, g.order_sn ORDER BY g.page_seq DESC, g.position DESC) = 1
),
esc AS (
  SELECT * FROM shopee_escrow WHERE error IS NULL OR error = ''
  QUALIFY row_number() OVER (PARTITION BY store, order_sn
                             ORDER BY landed_at DESC, order_income.commission_fee DESC NULLS LAST,
                                      order_income.buyer_total_amount DESC NULLS LAST,
                                      order_income.seller_transaction_fee DESC NULLS LAST,
                                      order_income.service_fee DESC NULLS LAST,
                                      order_income.actual_shipping_fee DESC NULLS LAST,
                                      order_income.fbs_fee DESC NULLS LAST,
                                      order_income.order_ams_commission_fee DESC NULLS LAST,
                                      buyer_payment_info.buyer_total_amount DESC NULLS LAST) = 1
)"""

_SHIP = """
ship AS (
  SELECT store, shipment_id,
         CASE WHEN list_cost > 0 THEN list_cost ELSE coalesce(base_cost, 0) END AS cost
  FROM ml_shipments WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY store, shipment_id ORDER BY landed_at DESC,
          CASE WHEN list_cost > 0 THEN list_cost ELSE coalesce(base_cost, 0) END DESC) = 1
)"""

_ML_ID = "CASE WHEN buyer.id IS NULL OR buyer.id IN ('', '0') THEN 0 ELSE try_cast(buyer.id AS BIGINT) END"
_SHP_ID = "CASE WHEN buyer_user_id IS NULL OR buyer_user_id IN ('', '0') THEN 0 ELSE try_cast(buyer_user_id AS BIGINT) END"
_UNKNOWN = "'CLIENTE NÃO INFORMADO'"

# White space at the edges of text, as str.strip() sees it.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}]"


def _norm(col: str) -> str:
    stripped = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"regexp_replace({stripped}, '\\.0$', '')"


def _cut(col: str, n: int) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN '' ELSE substr({col}, 1, {n}) END"


ML_ORDERS_TO_STAR = f"""
WITH {_CUR_ML}
SELECT store, id AS order_id, {_ML_ID} AS customer_id, 1 AS channel_id,
       CASE WHEN regexp_full_match(date_created,
            '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?([+-][0-9]{{2}}:[0-9]{{2}})?)?')
            THEN try_cast(date_created AS TIMESTAMPTZ) END AS created_at,
       status,
       round(coalesce(total_amount, 0), 2)::DECIMAL(18,2) AS goods_amount,
       round(coalesce(paid_amount, 0), 2)::DECIMAL(18,2) AS buyer_paid,
       'MERCADO LIVRE' AS origin
FROM cur
"""

ML_CUSTOMERS = f"""
WITH {_CUR_ML}
SELECT store, id AS order_id, {_ML_ID} AS customer_id,
       substr(CASE WHEN buyer.nickname IS NULL OR buyer.nickname = '' THEN {_UNKNOWN} ELSE buyer.nickname END, 1, 100)
         AS nickname,
       '' AS full_name
FROM cur
"""

ML_ITEMS = f"""
WITH {_CUR_ML},
lines AS (SELECT store, id, generate_subscripts(order_items, 1) - 1 AS line_pos, unnest(order_items) AS l FROM cur)
SELECT store, id AS order_id, line_pos::INT AS line_pos, coalesce(l.item.id, '') AS listing_id,
       (CASE WHEN l.quantity IS NULL OR l.quantity = 0 THEN 1 ELSE trunc(l.quantity) END)::INT AS quantity,
       round(coalesce(l.unit_price, 0), 2)::DECIMAL(18,2) AS unit_price
FROM lines
"""

ML_LISTINGS = f"""
WITH {_CUR_ML},
lines AS (SELECT store, id, generate_subscripts(order_items, 1) - 1 AS line_pos, unnest(order_items) AS l FROM cur)
SELECT store, id AS order_id, line_pos::INT AS line_pos, coalesce(l.item.id, '') AS listing_id, 1 AS channel_id,
       {_cut('l.item.seller_sku', 100)} AS sku, {_cut('l.item.title', 255)} AS title,
       {_cut('l.item.listing_type_id', 50)} AS listing_type
FROM lines
"""

LAST_LISTING = f"""
WITH {_CUR_ML},
lines AS (SELECT store, id, page_seq, position, generate_subscripts(order_items, 1) AS line_pos,
                 unnest(order_items) AS l FROM cur)
SELECT store, coalesce(l.item.id, '') AS listing_id, 1 AS channel_id,
       {_cut('l.item.seller_sku', 100)} AS sku, {_cut('l.item.title', 255)} AS title,
       {_cut('l.item.listing_type_id', 50)} AS listing_type
FROM lines
QUALIFY row_number() OVER (PARTITION BY store, coalesce(l.item.id, '')
                           ORDER BY page_seq DESC, position DESC, line_pos DESC) = 1
"""

LAST_CUSTOMER = f"""
WITH {_CUR_ML}
SELECT store, {_ML_ID} AS customer_id,
       substr(CASE WHEN buyer.nickname IS NULL OR buyer.nickname = '' THEN {_UNKNOWN} ELSE buyer.nickname END, 1, 100)
         AS nickname,
       '' AS full_name
FROM cur
QUALIFY row_number() OVER (PARTITION BY store, {_ML_ID} ORDER BY page_seq DESC, position DESC) = 1
"""

ENRICH_SHIPPING = f"""
WITH {_CUR_ML}, {_SHIP}
SELECT c.store, c.id AS order_id, c.shipping.id AS shipping_id,
       round(coalesce(s.cost, 0), 2)::DECIMAL(18,2) AS shipment_cost, s.cost IS NOT NULL AS matched
FROM cur c LEFT JOIN ship s ON s.store = c.store AND s.shipment_id = c.shipping.id
"""

ML_FEE_TOTALS = f"""
WITH {_CUR_ML},
fees AS (SELECT store, id, unnest(fee_details) AS f FROM cur),
comm AS (
  SELECT store, id, coalesce((SELECT sum(coalesce(x.sale_fee, 0)) FROM unnest(order_items) t(x)), 0) AS amount
  FROM cur
),
decl AS (
  SELECT c.store, c.id, coalesce(sum(coalesce(f.f.amount, 0)), 0) AS amount
  FROM cur c LEFT JOIN fees f ON f.store = c.store AND f.id = c.id AND f.f.type IN ('shipping_fee', 'shipping_cost')
  GROUP BY 1, 2
),
other AS (
  SELECT store, id, CASE WHEN f.type IS NULL OR f.type = '' THEN 'OUTROS' ELSE upper(f.type) END AS fee_type,
         sum(coalesce(f.amount, 0)) AS amount
  FROM fees WHERE f.type IS NULL OR f.type NOT IN ('shipping_fee', 'shipping_cost')
  GROUP BY 1, 2, 3
)
SELECT store, id AS order_id, 'commission' AS fee_type, amount::DECIMAL(18,4) AS amount FROM comm
UNION ALL SELECT store, id, 'declared_shipping', amount::DECIMAL(18,4) FROM decl
UNION ALL SELECT store, id, fee_type, amount::DECIMAL(18,4) FROM other
"""

ML_FEES = f"""
WITH {_CUR_ML}, {_SHIP},
fees AS (SELECT store, id, unnest(fee_details) AS f FROM cur),
base AS (
  SELECT c.store, c.id, c.date_created,
         coalesce((SELECT sum(coalesce(x.sale_fee, 0)) FROM unnest(c.order_items) t(x)), 0) AS commission,
         coalesce((SELECT sum(coalesce(y.amount, 0)) FROM unnest(c.fee_details) t(y)
                   WHERE y.type IN ('shipping_fee', 'shipping_cost')), 0) AS declared,
         coalesce(s.cost, 0) AS ship
  FROM cur c LEFT JOIN ship s ON s.store = c.store AND s.shipment_id = c.shipping.id
),
other AS (
  SELECT store, id, CASE WHEN f.type IS NULL OR f.type = '' THEN 'OUTROS' ELSE upper(f.type) END AS category,
         sum(coalesce(f.amount, 0)) AS amount
  FROM fees WHERE f.type IS NULL OR f.type NOT IN ('shipping_fee', 'shipping_cost')
  GROUP BY 1, 2, 3
),
computed AS (
  SELECT store, id, date_created, 'COMISSAO' AS category, commission AS amount FROM base
  UNION ALL SELECT store, id, date_created, 'FRETE', greatest(declared, ship) FROM base
),
rows AS (
  SELECT store, id, date_created, category, amount FROM computed c
  WHERE NOT EXISTS (SELECT 1 FROM other o WHERE o.store = c.store AND o.id = c.id AND o.category = c.category)
  UNION ALL
  SELECT o.store, o.id, b.date_created, o.category, o.amount FROM other o JOIN base b USING (store, id)
)
SELECT store, 'ML-' || id || '-' || category AS fee_id, id AS order_id, 1 AS channel_id,
       try_strptime(substr(date_created, 1, 10), '%Y-%m-%d')::DATE AS fee_date, category,
       round(amount, 2)::DECIMAL(18,2) AS amount
FROM rows WHERE amount <> 0
"""

SHOPEE_ORDERS_TO_STAR = f"""
WITH {_CUR_SHP},
val AS (
  SELECT store, order_sn,
         coalesce((SELECT sum((CASE WHEN x.model_quantity_purchased IS NULL OR x.model_quantity_purchased = 0 THEN 1
                                   ELSE trunc(x.model_quantity_purchased) END)::INT
                              * coalesce(x.model_discounted_price, 0))
                   FROM unnest(item_list) t(x)), 0) AS goods
  FROM cur
)
SELECT c.store, c.order_sn AS order_id, {_SHP_ID.replace('buyer_user_id', 'c.buyer_user_id')} AS customer_id,
       2 AS channel_id,
       CASE WHEN c.create_time IS NULL OR c.create_time = 0 THEN NULL ELSE to_timestamp(c.create_time) END
         AS created_at,
       c.order_status AS status,
       round(v.goods, 2)::DECIMAL(18,2) AS goods_amount,
       round(coalesce(nullif(e.buyer_payment_info.buyer_total_amount, 0), nullif(e.order_income.buyer_total_amount, 0),
                      nullif(CASE WHEN regexp_full_match(trim(c.total_amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                                  THEN try_cast(trim(c.total_amount) AS DECIMAL(18,4)) END, 0), 0), 2)::DECIMAL(18,2)
         AS buyer_paid,
       'SHOPEE' AS origin
FROM cur c JOIN val v USING (store, order_sn) LEFT JOIN esc e ON e.store = c.store AND e.order_sn = c.order_sn
"""

SHOPEE_CUSTOMERS = f"""
WITH {_CUR_SHP}
SELECT store, order_sn AS order_id, {_SHP_ID} AS customer_id,
       substr(CASE WHEN buyer_username IS NULL OR buyer_username = '' THEN {_UNKNOWN} ELSE buyer_username END, 1, 100)
         AS nickname,
       '' AS full_name
FROM cur
"""

SHOPEE_ITEMS = f"""
WITH {_CUR_SHP},
lines AS (SELECT store, order_sn, generate_subscripts(item_list, 1) - 1 AS line_pos, unnest(item_list) AS l FROM cur)
SELECT store, order_sn AS order_id, line_pos::INT AS line_pos, coalesce(l.item_id, '') AS listing_id,
       (CASE WHEN l.model_quantity_purchased IS NULL OR l.model_quantity_purchased = 0 THEN 1
             ELSE trunc(l.model_quantity_purchased) END)::INT AS quantity,
       round(coalesce(l.model_discounted_price, 0), 2)::DECIMAL(18,2) AS unit_price
FROM lines
"""

SHOPEE_LISTINGS = f"""
WITH {_CUR_SHP},
lines AS (SELECT store, order_sn, generate_subscripts(item_list, 1) - 1 AS line_pos, unnest(item_list) AS l FROM cur)
SELECT store, order_sn AS order_id, line_pos::INT AS line_pos, coalesce(l.item_id, '') AS listing_id, 2 AS channel_id,
       {_cut('l.item_sku', 100)} AS sku, {_cut('l.item_name', 255)} AS title, '' AS listing_type
FROM lines
"""

SHOPEE_FEES = f"""
WITH {_CUR_SHP},
unp AS (
  SELECT c.store, c.order_sn, c.create_time, u.category, u.amount
  FROM cur c JOIN esc e ON e.store = c.store AND e.order_sn = c.order_sn,
  LATERAL (VALUES ('COMISSAO', e.order_income.commission_fee),
                  ('TAXA_TRANSACAO', e.order_income.seller_transaction_fee),
                  ('TAXA_SERVICO', e.order_income.service_fee),
                  ('FRETE', e.order_income.actual_shipping_fee),
                  ('CUSTO_FULL', e.order_income.fbs_fee),
                  ('AFILIADOS', e.order_income.order_ams_commission_fee)) u(category, amount)
)
SELECT store, 'SHP-' || order_sn || '-' || category AS fee_id, order_sn AS order_id, 2 AS channel_id,
       CASE WHEN create_time IS NULL OR create_time = 0 THEN NULL ELSE to_timestamp(create_time)::DATE END AS fee_date,
       category, round(amount, 2)::DECIMAL(18,2) AS amount
FROM unp WHERE amount IS NOT NULL AND amount <> 0
"""

SHOPEE_ORDER_VALUE = f"""
WITH {_CUR_SHP}
SELECT store, order_sn,
       round(coalesce((SELECT sum((CASE WHEN x.model_quantity_purchased IS NULL OR x.model_quantity_purchased = 0
                                        THEN 1 ELSE trunc(x.model_quantity_purchased) END)::INT
                                  * coalesce(x.model_discounted_price, 0)) FROM unnest(item_list) t(x)), 0), 2)
         ::DECIMAL(18,2) AS goods_amount,
       coalesce(len(item_list), 0)::INT AS n_lines
FROM cur
"""

ENRICH_ESCROW = f"""
WITH {_CUR_SHP}
SELECT c.store, c.order_sn,
       e.order_income.commission_fee, e.order_income.seller_transaction_fee, e.order_income.service_fee,
       e.order_income.actual_shipping_fee, e.order_income.fbs_fee, e.order_income.order_ams_commission_fee,
       e.order_income.buyer_total_amount, e.buyer_payment_info.buyer_total_amount AS buyer_payment_total,
       e.order_sn IS NOT NULL AS matched
FROM cur c LEFT JOIN esc e ON e.store = c.store AND e.order_sn = c.order_sn
"""

SHOPEE_LISTING_GAPS = """
WITH lst AS (SELECT store, order_sn, min(landed_at) AS first_listed_at FROM shopee_order_list
             WHERE order_sn <> '' GROUP BY 1, 2),
det AS (SELECT store, order_sn, bool_or(page_error IS NULL OR page_error = '') AS any_good
        FROM shopee_order_details GROUP BY 1, 2)
SELECT l.store, l.order_sn, CASE WHEN d.order_sn IS NULL THEN 'missing' ELSE 'failed_page' END AS reason,
       l.first_listed_at
FROM lst l LEFT JOIN det d USING (store, order_sn)
WHERE d.order_sn IS NULL OR NOT d.any_good
"""

MERGE_ORDER_ITEMS = f"""
WITH ml AS (
  WITH {_CUR_ML}
  SELECT store, 1 AS channel_id, id AS order_id, coalesce(l.item.id, '') AS listing_id,
         (CASE WHEN l.quantity IS NULL OR l.quantity = 0 THEN 1 ELSE trunc(l.quantity) END)::INT AS q,
         round(coalesce(l.unit_price, 0), 2) AS p
  FROM (SELECT store, id, unnest(order_items) AS l FROM cur)
),
shp AS (
  WITH {_CUR_SHP}
  SELECT store, 2 AS channel_id, order_sn AS order_id, coalesce(l.item_id, '') AS listing_id,
         (CASE WHEN l.model_quantity_purchased IS NULL OR l.model_quantity_purchased = 0 THEN 1
               ELSE trunc(l.model_quantity_purchased) END)::INT AS q,
         round(coalesce(l.model_discounted_price, 0), 2) AS p
  FROM (SELECT store, order_sn, unnest(item_list) AS l FROM cur)
)
SELECT store, channel_id, order_id, listing_id, sum(q)::BIGINT AS quantity, max(p)::DECIMAL(18,2) AS unit_price
FROM (SELECT * FROM ml UNION ALL SELECT * FROM shp)
GROUP BY 1, 2, 3, 4
"""

_SHEET_COST = (
    "CASE WHEN regexp_full_match(replace(regexp_replace(cost, '^{ws}+|{ws}+$', '', 'g'), ',', '.'),"
    " '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
    " THEN try_cast(replace(regexp_replace(cost, '^{ws}+|{ws}+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END"
).format(ws=_WS)
_JSON_COST = (
    "CASE WHEN regexp_full_match(regexp_replace(cost, '^{ws}+|{ws}+$', '', 'g'),"
    " '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
    " THEN try_cast(regexp_replace(cost, '^{ws}+|{ws}+$', '', 'g') AS DECIMAL(18,4)) END"
).format(ws=_WS)

SCAN_COST_SHEET = f"""
SELECT store, row_num, {_norm('sku')} AS sku, {_SHEET_COST} AS cost
FROM cost_lists
WHERE source = 'sheet' AND sku IS NOT NULL AND {_norm('sku')} <> 'nan' AND {_SHEET_COST} IS NOT NULL
"""

SCAN_COST_JSON = f"""
SELECT store, row_num, {_norm('sku')} AS sku, {_JSON_COST} AS cost
FROM cost_lists
WHERE source = 'json' AND sku IS NOT NULL AND {_norm('sku')} <> 'nan' AND {_JSON_COST} IS NOT NULL
"""

LAST_COST = f"""
SELECT store, {_norm('sku')} AS sku, {_SHEET_COST} AS cost, row_num
FROM cost_lists
WHERE source = 'bulk_sheet' AND sku IS NOT NULL AND {_norm('sku')} <> 'nan' AND {_SHEET_COST} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store, {_norm('sku')} ORDER BY row_num DESC) = 1
"""

MERGE_COST_SOURCES = f"""
WITH v AS (
  SELECT store, row_num, {_norm('sku')} AS sku, {_SHEET_COST} AS cost, 'sheet' AS winning_source, 0 AS r
  FROM cost_lists WHERE source = 'sheet'
  UNION ALL
  SELECT store, row_num, {_norm('sku')}, {_JSON_COST}, 'json', 1 FROM cost_lists WHERE source = 'json'
)
SELECT store, sku, cost, winning_source FROM v
WHERE sku IS NOT NULL AND sku <> 'nan' AND cost IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store, sku ORDER BY r DESC, row_num DESC) = 1
"""

VALID_COST_ROWS = f"""
WITH c AS (
  SELECT row_num, store, source, sku AS raw_sku, cost AS raw_cost,
         CASE WHEN source = 'json' THEN {_JSON_COST} ELSE {_SHEET_COST} END AS parsed
  FROM cost_lists WHERE source IN ('sheet', 'bulk_sheet', 'json')
)
SELECT row_num, store, source, raw_sku, raw_cost,
       CASE WHEN raw_sku IS NULL THEN 'null_sku' WHEN {_norm('raw_sku')} = 'nan' THEN 'nan_sku' ELSE 'bad_cost' END
         AS reason
FROM c WHERE raw_sku IS NULL OR {_norm('raw_sku')} = 'nan' OR parsed IS NULL
"""

SCAN_BILLING_PERIODS = """
SELECT DISTINCT store, period_key FROM billing_periods WHERE period_key IS NOT NULL AND period_key <> ''
"""

BILLING_PERIODS_IN_RANGE = """
WITH cat AS (SELECT DISTINCT store, period_key FROM billing_periods WHERE period_key IS NOT NULL AND period_key <> ''),
stores AS (SELECT DISTINCT store FROM billing_periods),
keyed AS (
  SELECT store, period_key,
         CASE WHEN regexp_full_match(period_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(period_key, '%Y-%m-%d')::DATE END AS period_date
  FROM cat
)
SELECT store, period_key, period_date FROM keyed
WHERE period_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-01'
UNION ALL
SELECT s.store, strftime(m, '%Y-%m-%d') AS period_key, m::DATE AS period_date
FROM stores s, generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m)
WHERE s.store NOT IN (SELECT store FROM cat)
"""

_CLASSIFY = """
CASE
  WHEN upper(regexp_replace(charge_type, '^{ws}+|{ws}+$', '', 'g')) = 'STORAGE' THEN 'ARMAZENAMENTO_FULL'
  WHEN upper(regexp_replace(charge_type, '^{ws}+|{ws}+$', '', 'g')) = 'FULFILLMENT' THEN 'COLETA_FULL'
  WHEN upper(regexp_replace(charge_type, '^{ws}+|{ws}+$', '', 'g')) = 'RETURN' THEN 'DEVOLUCAO'
  WHEN upper(regexp_replace(charge_type, '^{ws}+|{ws}+$', '', 'g'))
       IN ('AFFILIATES', 'PADS_AFFILIATES', 'AFFILIATE_PROGRAM', 'PRODUCT_ADS_AFFILIATES') THEN 'CUSTO_AFILIADO'
  WHEN contains(lower(label), 'full storage') OR contains(lower(label), 'storage')
    OR contains(lower(label), 'armazenamento') OR contains(lower(label), 'almacenamiento') THEN 'ARMAZENAMENTO_FULL'
  WHEN contains(lower(label), 'fulfillment') OR contains(lower(label), 'inbound')
    OR contains(lower(label), 'coleta') THEN 'COLETA_FULL'
  WHEN contains(lower(label), 'return') OR contains(lower(label), 'devolução')
    OR contains(lower(label), 'devolucion') OR contains(lower(label), 'devolucao') THEN 'DEVOLUCAO'
  WHEN contains(lower(label), 'afiliado') OR contains(lower(label), 'affiliate')
    OR contains(lower(label), 'porcentagem de parceria') THEN 'CUSTO_AFILIADO'
END""".format(ws=_WS)

_SLOTS = """
slots AS (
  SELECT * FROM billing_charges
  QUALIFY row_number() OVER (PARTITION BY store, page_seq, position ORDER BY landed_at) = 1
)"""

CLASSIFY_CHARGES = f"""
WITH {_SLOTS}
SELECT store, page_seq, position, period_key, {_CLASSIFY} AS cost_type,
       abs(coalesce(amount, 0))::DECIMAL(18,4) AS amount
FROM slots WHERE {_CLASSIFY} IS NOT NULL
"""

MONTHLY_OPERATING_COSTS = f"""
WITH {_SLOTS},
sel AS ({BILLING_PERIODS_IN_RANGE}),
c AS (SELECT s.* FROM slots s JOIN sel USING (store, period_key)),
has_summary AS (SELECT DISTINCT store, period_key FROM c WHERE source = 'summary'),
kept AS (
  SELECT * FROM c WHERE source = 'summary'
  UNION ALL
  SELECT * FROM c WHERE source = 'details' AND (store, period_key) NOT IN (SELECT store, period_key FROM has_summary)
)
SELECT store, try_strptime(period_key, '%Y-%m-%d')::DATE AS metric_date, cost_type,
       round(sum(amount), 2)::DECIMAL(18,2) AS amount
FROM (SELECT store, period_key, {_CLASSIFY} AS cost_type, abs(coalesce(amount, 0)) AS amount FROM kept)
WHERE cost_type IS NOT NULL
GROUP BY store, period_key, cost_type
"""

SCAN_ML_ADS = """
SELECT store, campaign_id, coalesce(campaign_name, 'Campanha Sem Nome') AS campaign_name
FROM ad_campaigns WHERE channel_id = 1
QUALIFY row_number() OVER (PARTITION BY store, campaign_id ORDER BY landed_at DESC, campaign_name DESC NULLS LAST) = 1
"""

SCAN_SHOPEE_ADS = """
SELECT store, 'SHP_' || campaign_id AS campaign_id, campaign_id AS source_id,
       coalesce(campaign_name, 'Campanha_Sem_Nome') AS campaign_name
FROM ad_campaigns WHERE channel_id = 2 AND campaign_id IS NOT NULL AND campaign_id <> ''
QUALIFY row_number() OVER (PARTITION BY store, campaign_id ORDER BY landed_at DESC, campaign_name DESC NULLS LAST) = 1
"""


def _first_present(keys: list[str], absent: str) -> str:
    expr = absent
    for k in reversed(keys):
        expr = f"CASE WHEN map_contains(fields, '{k}') THEN fields['{k}'] ELSE {expr} END"
    return expr


def _ml_measures() -> str:
    return (
        f"try_cast(trunc(try_cast({_first_present(['impressions', 'prints'], chr(39) + '0' + chr(39))} AS DECIMAL(38,6)))"
        " AS BIGINT) AS impressions, "
        f"try_cast(trunc(try_cast({_first_present(['clicks'], chr(39) + '0' + chr(39))} AS DECIMAL(38,6))) AS BIGINT)"
        " AS clicks, "
        f"round(try_cast({_first_present(['cost', 'consumed_budget'], chr(39) + '0' + chr(39))} AS DECIMAL(28,6)), 2)"
        "::DECIMAL(18,2) AS cost, "
        f"round(try_cast({_first_present(['amount_total', 'amount', 'gmv'], chr(39) + '0' + chr(39))}"
        " AS DECIMAL(28,6)), 2)::DECIMAL(18,2) AS revenue"
    )


ML_AD_METRICS = f"""
WITH recs AS (
  SELECT * FROM ad_metric_records WHERE channel_id = 1
  QUALIFY row_number() OVER (PARTITION BY store, page_seq, position ORDER BY landed_at) = 1
),
names AS ({SCAN_ML_ADS}),
m AS (
  SELECT store, page_seq, position, campaign_id,
         CASE WHEN coalesce(nullif(fields['date'], ''), nullif(fields['day'], '')) IS NOT NULL
              THEN try_strptime(coalesce(nullif(fields['date'], ''), nullif(fields['day'], '')), '%Y-%m-%d')::DATE
              ELSE request_to END AS metric_date,
         {_ml_measures()}
  FROM recs
)
SELECT m.store, m.page_seq, m.position, m.metric_date, m.campaign_id,
       substr(coalesce(n.campaign_name, 'Campanha Sem Nome'), 1, 255) AS campaign_name,
       impressions, clicks, cost, revenue
FROM m LEFT JOIN names n ON n.store = m.store AND n.campaign_id = m.campaign_id
WHERE m.metric_date IS NOT NULL
"""

ADS_ACCOUNT_FALLBACK = f"""
WITH acct AS (
  SELECT * FROM ad_account_metrics
  QUALIFY row_number() OVER (PARTITION BY store, request_date, landed_at ORDER BY advertiser_id DESC) = 1
),
covered AS (SELECT DISTINCT store, request_to AS request_date FROM ad_metric_records WHERE channel_id = 1),
q AS (SELECT a.* FROM acct a WHERE NOT EXISTS
        (SELECT 1 FROM covered c WHERE c.store = a.store AND c.request_date = a.request_date)),
m AS (
  SELECT store, request_date, landed_at,
         CASE WHEN coalesce(nullif(fields['date'], ''), nullif(fields['day'], '')) IS NOT NULL
              THEN try_strptime(coalesce(nullif(fields['date'], ''), nullif(fields['day'], '')), '%Y-%m-%d')::DATE
              ELSE request_date END AS metric_date,
         {_ml_measures()}
  FROM q
)
SELECT store, metric_date, 'CONSOLIDADO' AS campaign_id, 'Custos Gerais da Conta' AS campaign_name,
       impressions, clicks, cost, revenue
FROM m WHERE metric_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store, metric_date ORDER BY landed_at DESC, request_date DESC) = 1
"""

DAY_SPINE = """
WITH r AS (SELECT store, min(request_from) AS s, max(request_to) AS e FROM ad_metric_records GROUP BY store)
SELECT store, d::DATE AS day FROM r, generate_series(s, e, INTERVAL 1 DAY) g(d) WHERE s <= e
"""

MONTH_SPINE = """
WITH s AS (SELECT DISTINCT store FROM billing_periods)
SELECT store, m::DATE AS month_start, strftime(m, '%Y-%m-%d') AS period_key
FROM s, generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m)
"""

DUPLICATE_LANDING_REPORT = """
WITH t AS (
  SELECT 'ml_order_records' AS table_name, store, page_seq, position, id AS id FROM ml_order_records
  UNION ALL SELECT 'shopee_order_list', store, page_seq, position, order_sn FROM shopee_order_list
  UNION ALL SELECT 'shopee_order_details', store, page_seq, position, order_sn FROM shopee_order_details
  UNION ALL SELECT 'ad_metric_records', store, page_seq, position, campaign_id FROM ad_metric_records
  UNION ALL SELECT 'billing_charges', store, page_seq, position, period_key FROM billing_charges
),
ids AS (
  SELECT table_name, store, id, count(DISTINCT (page_seq, position)) AS n FROM t WHERE id IS NOT NULL GROUP BY ALL
),
ids_per AS (SELECT table_name, store, count(*) AS n_ids, count(*) FILTER (WHERE n > 1) AS multi FROM ids GROUP BY ALL)
SELECT t.table_name, t.store, count(*)::BIGINT AS n_rows, count(DISTINCT (page_seq, position))::BIGINT AS n_slots,
       (count(*) - count(DISTINCT (page_seq, position)))::BIGINT AS copy_rows,
       coalesce(any_value(i.n_ids), 0)::BIGINT AS n_ids, coalesce(any_value(i.multi), 0)::BIGINT AS multi_slot_ids
FROM t LEFT JOIN ids_per i USING (table_name, store)
GROUP BY t.table_name, t.store
"""

ORDER_STATUS_HISTORY = """
WITH r AS (
  SELECT * FROM ml_order_records
  QUALIFY row_number() OVER (PARTITION BY store, page_seq, position ORDER BY landed_at) = 1
),
f AS (
  SELECT *, lag(status) OVER (PARTITION BY store, id ORDER BY page_seq, position) AS prev,
         row_number() OVER (PARTITION BY store, id ORDER BY page_seq, position) AS rn
  FROM r
)
SELECT store, id AS order_id,
       row_number() OVER (PARTITION BY store, id ORDER BY page_seq, position)::INT AS change_no,
       status, paid_amount, page_seq, landed_at
FROM f WHERE rn = 1 OR status IS DISTINCT FROM prev
"""

ORACLES: dict[str, str] = {
    "ml_orders_to_star": ML_ORDERS_TO_STAR,
    "ml_customers": ML_CUSTOMERS,
    "ml_items": ML_ITEMS,
    "ml_listings": ML_LISTINGS,
    "last_listing": LAST_LISTING,
    "last_customer": LAST_CUSTOMER,
    "enrich_shipping": ENRICH_SHIPPING,
    "ml_fee_totals": ML_FEE_TOTALS,
    "ml_fees": ML_FEES,
    "shopee_orders_to_star": SHOPEE_ORDERS_TO_STAR,
    "shopee_customers": SHOPEE_CUSTOMERS,
    "shopee_items": SHOPEE_ITEMS,
    "shopee_listings": SHOPEE_LISTINGS,
    "shopee_fees": SHOPEE_FEES,
    "shopee_order_value": SHOPEE_ORDER_VALUE,
    "enrich_escrow": ENRICH_ESCROW,
    "shopee_listing_gaps": SHOPEE_LISTING_GAPS,
    "merge_order_items": MERGE_ORDER_ITEMS,
    "scan_cost_sheet": SCAN_COST_SHEET,
    "scan_cost_json": SCAN_COST_JSON,
    "last_cost": LAST_COST,
    "merge_cost_sources": MERGE_COST_SOURCES,
    "valid_cost_rows": VALID_COST_ROWS,
    "scan_billing_periods": SCAN_BILLING_PERIODS,
    "billing_periods_in_range": BILLING_PERIODS_IN_RANGE,
    "classify_charges": CLASSIFY_CHARGES,
    "monthly_operating_costs": MONTHLY_OPERATING_COSTS,
    "scan_ml_ads": SCAN_ML_ADS,
    "scan_shopee_ads": SCAN_SHOPEE_ADS,
    "ml_ad_metrics": ML_AD_METRICS,
    "ads_account_fallback": ADS_ACCOUNT_FALLBACK,
    "day_spine": DAY_SPINE,
    "month_spine": MONTH_SPINE,
    "duplicate_landing_report": DUPLICATE_LANDING_REPORT,
    "order_status_history": ORDER_STATUS_HISTORY,
}

# -- further statements ---------------------------------------------------------------------------

_ORDERS = f"""
orders AS (
  SELECT * FROM ({ML_ORDERS_TO_STAR})
  UNION ALL
  SELECT * FROM ({SHOPEE_ORDERS_TO_STAR})
)"""

UNION_CHANNELS = f"""
WITH {_ORDERS}
SELECT store, order_id, channel_id, customer_id, created_at, status, goods_amount, buyer_paid, origin FROM orders
"""

CHANNEL_CURSOR = f"""
WITH {_ORDERS},
d AS (SELECT * FROM orders WHERE created_at IS NOT NULL),
per AS (
  SELECT store, channel_id, max(created_at) AS last_created FROM d GROUP BY 1, 2
  UNION ALL
  SELECT store, NULL::INT, max(created_at) FROM d GROUP BY 1
)
SELECT store, channel_id, last_created,
       strftime(last_created AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '.000-00:00' AS cursor
FROM per
"""

CUSTOMER_ORDER_COUNTS = f"""
WITH {_ORDERS},
per AS (
  SELECT store, channel_id, customer_id, count(*) AS n_orders, sum(buyer_paid)::DECIMAL(18,2) AS total_paid,
         min(created_at) AS first_order, max(created_at) AS last_order
  FROM orders GROUP BY 1, 2, 3
)
SELECT store, channel_id, customer_id, n_orders, total_paid, first_order, last_order,
       n_orders / sum(n_orders) OVER (PARTITION BY store, channel_id) AS share
FROM per
"""

LATE_LANDINGS = f"""
WITH {_ORDERS},
first AS (
  SELECT store, 1 AS channel_id, id AS order_id, min(landed_at) AS first_landed FROM ml_order_records GROUP BY 1, 2, 3
  UNION ALL
  SELECT store, 2, order_sn, min(landed_at) FROM shopee_order_details GROUP BY 1, 2, 3
),
d AS (
  SELECT o.store, o.channel_id, date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS month,
         floor((epoch_us(f.first_landed) - epoch_us(o.created_at)) / 86400000000.0)::INT AS delay
  FROM orders o LEFT JOIN first f USING (store, channel_id, order_id)
  WHERE o.created_at IS NOT NULL
)
SELECT store, channel_id, month, count(*) AS n_orders, count(*) FILTER (WHERE delay > 7) AS n_late,
       max(delay)::INT AS max_delay_days
FROM d GROUP BY 1, 2, 3
"""

_LISTINGS = f"""
ml_lst AS (
  WITH {_CUR_ML}
  SELECT store, 1 AS channel_id, coalesce(l.item.id, '') AS listing_id, {_cut('l.item.seller_sku', 100)} AS sku,
         {_cut('l.item.title', 255)} AS title
  FROM (SELECT store, page_seq, position, generate_subscripts(order_items, 1) AS p, unnest(order_items) AS l FROM cur)
  QUALIFY row_number() OVER (PARTITION BY store, coalesce(l.item.id, '') ORDER BY page_seq DESC, position DESC,
                             p DESC) = 1
),
shp_lst AS (
  WITH {_CUR_SHP}
  SELECT store, 2 AS channel_id, coalesce(l.item_id, '') AS listing_id, {_cut('l.item_sku', 100)} AS sku,
         {_cut('l.item_name', 255)} AS title
  FROM (SELECT store, page_seq, position, generate_subscripts(item_list, 1) AS p, unnest(item_list) AS l FROM cur)
  QUALIFY row_number() OVER (PARTITION BY store, coalesce(l.item_id, '') ORDER BY page_seq DESC, position DESC,
                             p DESC) = 1
),
listings AS (SELECT * FROM ml_lst UNION ALL SELECT * FROM shp_lst)"""

VALID_PRODUCT_SKUS = f"""
WITH {_LISTINGS}
SELECT store, channel_id, listing_id, sku, {_norm('sku')} AS product_sku
FROM listings WHERE {_norm('sku')} <> '' AND lower({_norm('sku')}) <> 'nan'
"""

CONSOLIDATE_PRODUCTS = f"""
WITH {_LISTINGS},
v AS (SELECT store, {_norm('sku')} AS product_sku, title FROM listings
      WHERE {_norm('sku')} <> '' AND lower({_norm('sku')}) <> 'nan')
SELECT store, product_sku AS product_id, product_sku AS sku, substr(max(coalesce(title, '')), 1, 255) AS description,
       0::DECIMAL(18,2) AS unit_cost
FROM v GROUP BY store, product_sku
"""

_MERGED = MERGE_COST_SOURCES.strip()

UPDATE_PRODUCT_COSTS = f"""
WITH p AS ({CONSOLIDATE_PRODUCTS}), c AS ({_MERGED})
SELECT p.store, p.product_id, p.sku, p.description,
       CASE WHEN c.sku IS NOT NULL THEN round(c.cost, 2)::DECIMAL(18,2) ELSE p.unit_cost END AS unit_cost
FROM p LEFT JOIN c ON c.store = p.store AND c.sku = p.sku
"""

ENRICH_PRODUCT_COSTS = f"""
WITH p AS ({CONSOLIDATE_PRODUCTS}), c AS ({_MERGED})
SELECT p.store, p.product_id, p.sku, p.description,
       CASE WHEN c.sku IS NOT NULL THEN round(c.cost, 2)::DECIMAL(18,2) ELSE p.unit_cost END AS unit_cost,
       c.sku IS NOT NULL AS matched
FROM p LEFT JOIN c ON c.store = p.store AND c.sku = p.sku
"""

BULK_COST_UPDATE = f"""
WITH p AS ({CONSOLIDATE_PRODUCTS}), c AS ({LAST_COST.strip()})
SELECT p.store, p.product_id, p.sku, p.description,
       CASE WHEN c.sku IS NOT NULL THEN round(c.cost, 2)::DECIMAL(18,2) ELSE p.unit_cost END AS unit_cost
FROM p LEFT JOIN c ON c.store = p.store AND c.sku = p.sku
"""

TOP_SKUS_BY_MONTH = f"""
WITH {_ORDERS}, {_LISTINGS}, items AS ({MERGE_ORDER_ITEMS}),
lines AS (
  SELECT i.store, i.channel_id, i.order_id, i.quantity, {_norm('l.sku')} AS sku,
         date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS month
  FROM items i
  JOIN orders o ON o.store = i.store AND o.channel_id = i.channel_id AND o.order_id = i.order_id
  LEFT JOIN listings l ON l.store = i.store AND l.channel_id = i.channel_id AND l.listing_id = i.listing_id
  WHERE o.created_at IS NOT NULL
),
per AS (
  SELECT store, month, sku, sum(quantity)::BIGINT AS quantity, count(DISTINCT (channel_id, order_id)) AS n_orders
  FROM lines WHERE sku IS NOT NULL AND sku <> '' AND lower(sku) <> 'nan' GROUP BY 1, 2, 3
)
SELECT store, month, rank::INT AS rank, sku, quantity, n_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY store, month ORDER BY quantity DESC, sku ASC) AS rank FROM per
) WHERE rank <= 10
"""

SHOPEE_LISTED_ORDERS = """
WITH good AS (
  SELECT * FROM shopee_order_details WHERE page_error IS NULL OR page_error = ''
  QUALIFY row_number() OVER (PARTITION BY store, order_sn ORDER BY page_seq DESC, position DESC) = 1
),
times AS (
  SELECT store, order_sn, count(DISTINCT (page_seq, position)) AS times_listed
  FROM shopee_order_list WHERE order_sn <> '' GROUP BY 1, 2
)
SELECT g.store, g.order_sn, g.page_seq, g.position, t.times_listed
FROM good g JOIN times t USING (store, order_sn) WHERE g.order_sn <> ''
"""

SCAN_ML_ORDERS = f"""
WITH {_CUR_ML}
SELECT store, id AS order_id, page_seq, position, date_created, status, total_amount, paid_amount,
       buyer.id AS buyer_id, buyer.nickname AS nickname, shipping.id AS shipping_id,
       coalesce(len(order_items), 0)::INT AS n_items, coalesce(len(fee_details), 0)::INT AS n_fees
FROM cur
"""

SCAN_SHOPEE_ORDERS = """
SELECT store, order_sn, page_seq, position, create_time, order_status, total_amount, buyer_user_id,
       coalesce(len(item_list), 0)::INT AS n_items
FROM shopee_order_details WHERE page_error IS NULL OR page_error = ''
QUALIFY row_number() OVER (PARTITION BY store, order_sn ORDER BY page_seq DESC, position DESC) = 1
"""

SCAN_BILLING_CHARGES = f"""
WITH {_SLOTS}
SELECT store, page_seq, position, period_key, source, billing_group, charge_type, label, amount FROM slots
"""

BILLING_DETAIL_FALLBACK = f"""
WITH {_SLOTS},
sel AS ({BILLING_PERIODS_IN_RANGE}),
c AS (SELECT s.* FROM slots s WHERE (s.store, s.period_key) IN (SELECT store, period_key FROM sel)),
has_summary AS (SELECT DISTINCT store, period_key FROM c WHERE source = 'summary')
SELECT store, page_seq, position, period_key, source, billing_group, charge_type, label, amount FROM c
WHERE source = 'summary'
   OR (source = 'details' AND (store, period_key) NOT IN (SELECT store, period_key FROM has_summary))
"""

OPERATING_COST_SUMMARY = f"""
WITH m AS ({MONTHLY_OPERATING_COSTS})
SELECT store, cost_type, sum(amount)::DECIMAL(18,2) AS total, count(*) AS n_periods FROM m GROUP BY 1, 2
"""

BACKWARD_WINDOWS = """
WITH r AS (SELECT store, min(request_from) AS s, max(request_to) AS e FROM ad_metric_records
           WHERE channel_id = 2 GROUP BY store),
w AS (SELECT store, s, g.e::DATE AS window_to FROM r, generate_series(r.e, r.s, -INTERVAL 15 DAY) g(e) WHERE s <= r.e)
SELECT store, row_number() OVER (PARTITION BY store ORDER BY window_to)::INT AS window_no,
       greatest(s, window_to - INTERVAL 14 DAY)::DATE AS window_from, window_to
FROM w
"""

FORWARD_WINDOWS = """
WITH r AS (SELECT store, min(window_from) AS s, max(window_to) AS e FROM shopee_order_list GROUP BY store)
SELECT store, g.k AS window_from, least(g.k + 1296000, e) AS window_to
FROM r, generate_series(s, e - 1, 1296000) g(k) WHERE s < e
UNION ALL
SELECT store, s, e FROM r WHERE s >= e
"""


def _shp_measure(keys: list[str], integer: bool) -> str:
    v = f"coalesce({_first_present(keys, 'NULL')}, '0')"
    if integer:
        return f"try_cast(trunc(try_cast({v} AS DECIMAL(38,6))) AS BIGINT)"
    return f"round(try_cast({v} AS DECIMAL(28,6)), 2)::DECIMAL(18,2)"


SHOPEE_AD_METRICS = f"""
WITH recs AS (
  SELECT * FROM ad_metric_records WHERE channel_id = 2 AND campaign_id IS NOT NULL AND campaign_id <> ''
  QUALIFY row_number() OVER (PARTITION BY store, page_seq, position ORDER BY landed_at) = 1
),
names AS ({SCAN_SHOPEE_ADS}),
m AS (
  SELECT store, page_seq, position, 'SHP_' || campaign_id AS campaign_id,
         CASE
           WHEN map_contains(fields, 'timestamp') AND fields['timestamp'] IS NOT NULL AND fields['timestamp'] <> ''
                AND try_cast(fields['timestamp'] AS DECIMAL(38,6)) IS DISTINCT FROM 0
             THEN to_timestamp(try_cast(try_cast(fields['timestamp'] AS DECIMAL(38,6)) AS BIGINT))::DATE
           WHEN map_contains(fields, 'date') THEN
             CASE WHEN regexp_full_match(fields['date'], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN try_strptime(fields['date'], '%Y-%m-%d')::DATE END
           ELSE request_to
         END AS metric_date,
         {_shp_measure(['impression', 'views'], True)} AS impressions,
         {_shp_measure(['click', 'clicks'], True)} AS clicks,
         {_shp_measure(['expense', 'cost'], False)} AS cost,
         {_shp_measure(['gmv', 'direct_gmv'], False)} AS revenue,
         request_from, request_to
  FROM recs
)
SELECT m.store, m.page_seq, m.position, m.metric_date, m.campaign_id,
       substr(coalesce(n.campaign_name, 'Campanha_Sem_Nome'), 1, 255) AS campaign_name,
       impressions, clicks, cost, revenue
FROM m LEFT JOIN names n ON n.store = m.store AND n.campaign_id = m.campaign_id
WHERE m.metric_date IS NOT NULL
"""

SUM_SHOPEE_ADS = f"""
WITH s AS ({SHOPEE_AD_METRICS})
SELECT store, metric_date, campaign_id, campaign_name, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(cost)::DECIMAL(18,2) AS cost, sum(revenue)::DECIMAL(18,2) AS revenue
FROM s GROUP BY 1, 2, 3, 4
"""

UNION_AD_METRICS = f"""
WITH ml AS ({ML_AD_METRICS}),
ml_rows AS (
  SELECT store, metric_date, campaign_id, campaign_name, impressions, clicks, cost, revenue FROM ml
  QUALIFY row_number() OVER (PARTITION BY store, metric_date, campaign_id ORDER BY page_seq DESC, position DESC) = 1
),
fb AS ({ADS_ACCOUNT_FALLBACK}),
shp AS ({SUM_SHOPEE_ADS}),
shp_rows AS (
  SELECT * FROM shp
  QUALIFY row_number() OVER (PARTITION BY store, metric_date, campaign_id ORDER BY campaign_name DESC) = 1
)
SELECT * FROM ml_rows UNION ALL SELECT * FROM fb UNION ALL SELECT * FROM shp_rows
"""

ORACLES.update(
    {
        "union_channels": UNION_CHANNELS,
        "customer_order_counts": CUSTOMER_ORDER_COUNTS,
        "late_landings": LATE_LANDINGS,
        "valid_product_skus": VALID_PRODUCT_SKUS,
        "consolidate_products": CONSOLIDATE_PRODUCTS,
        "update_product_costs": UPDATE_PRODUCT_COSTS,
        "enrich_product_costs": ENRICH_PRODUCT_COSTS,
        "bulk_cost_update": BULK_COST_UPDATE,
        "top_skus_by_month": TOP_SKUS_BY_MONTH,
        "shopee_listed_orders": SHOPEE_LISTED_ORDERS,
        "scan_ml_orders": SCAN_ML_ORDERS,
        "scan_shopee_orders": SCAN_SHOPEE_ORDERS,
        "scan_billing_charges": SCAN_BILLING_CHARGES,
        "billing_detail_fallback": BILLING_DETAIL_FALLBACK,
        "operating_cost_summary": OPERATING_COST_SUMMARY,
        "backward_windows": BACKWARD_WINDOWS,
        "forward_windows": FORWARD_WINDOWS,
        "shopee_ad_metrics": SHOPEE_AD_METRICS,
        "sum_shopee_ads": SUM_SHOPEE_ADS,
        "union_ad_metrics": UNION_AD_METRICS,
    }
)

# -- composite reports and loads ----------------------------------------------------------------

_FEES = f"""
fees AS (
  SELECT store, fee_id, order_id, channel_id, fee_date, category, amount FROM ({ML_FEES})
  UNION ALL
  SELECT store, fee_id, order_id, channel_id, fee_date, category, amount FROM ({SHOPEE_FEES})
)"""

ORDER_MARGIN = f"""
WITH {_ORDERS}, {_FEES}, {_LISTINGS},
items AS ({MERGE_ORDER_ITEMS}),
products AS ({UPDATE_PRODUCT_COSTS}),
f AS (SELECT store, channel_id, order_id, sum(amount) AS fees FROM fees GROUP BY ALL),
l AS (
  SELECT i.store, i.channel_id, i.order_id, i.quantity, p.unit_cost
  FROM items i
  LEFT JOIN listings ls ON ls.store = i.store AND ls.channel_id = i.channel_id AND ls.listing_id = i.listing_id
  LEFT JOIN products p ON p.store = i.store AND p.sku = {_norm('ls.sku')}
),
c AS (
  SELECT store, channel_id, order_id, sum(coalesce(quantity * unit_cost, 0)) AS product_cost,
         count(*) FILTER (WHERE unit_cost IS NULL) AS uncosted_lines
  FROM l GROUP BY ALL
)
SELECT o.store, o.channel_id, o.order_id, o.buyer_paid,
       coalesce(f.fees, 0)::DECIMAL(18,2) AS fees, coalesce(c.product_cost, 0)::DECIMAL(18,2) AS product_cost,
       (o.buyer_paid - coalesce(f.fees, 0) - coalesce(c.product_cost, 0))::DECIMAL(18,2) AS margin,
       coalesce(c.uncosted_lines, 0)::INT AS uncosted_lines
FROM orders o
LEFT JOIN f ON f.store = o.store AND f.channel_id = o.channel_id AND f.order_id = o.order_id
LEFT JOIN c ON c.store = o.store AND c.channel_id = o.channel_id AND c.order_id = o.order_id
"""

MONTHLY_STORE_TOTALS = f"""
WITH {_ORDERS}, {_FEES},
ads AS ({UNION_AD_METRICS}),
opc AS ({MONTHLY_OPERATING_COSTS}),
parts AS (
  SELECT store, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, buyer_paid AS sales,
         0 AS fees, 0 AS ad_cost, 0 AS operating_costs FROM orders WHERE created_at IS NOT NULL
  UNION ALL SELECT store, date_trunc('month', fee_date)::DATE, 0, amount, 0, 0 FROM fees WHERE fee_date IS NOT NULL
  UNION ALL SELECT store, date_trunc('month', metric_date)::DATE, 0, 0, cost, 0 FROM ads
  UNION ALL SELECT store, date_trunc('month', metric_date)::DATE, 0, 0, 0, amount FROM opc
)
SELECT store, month, sum(sales)::DECIMAL(18,2) AS sales, sum(fees)::DECIMAL(18,2) AS fees,
       sum(ad_cost)::DECIMAL(18,2) AS ad_cost, sum(operating_costs)::DECIMAL(18,2) AS operating_costs
FROM parts GROUP BY 1, 2
"""

AD_RETURN_BY_DAY = f"""
WITH {_ORDERS}, ads AS ({UNION_AD_METRICS}),
parts AS (
  SELECT store, CASE WHEN starts_with(campaign_id, 'SHP_') THEN 2 ELSE 1 END AS channel_id, metric_date AS day,
         cost AS ad_cost, revenue AS ad_revenue, 0 AS sales, 0 AS n FROM ads
  UNION ALL
  SELECT store, channel_id, (created_at AT TIME ZONE 'UTC')::DATE, 0, 0, buyer_paid, 1 FROM orders
  WHERE created_at IS NOT NULL
),
g AS (
  SELECT store, channel_id, day, sum(ad_cost)::DECIMAL(18,2) AS ad_cost, sum(ad_revenue)::DECIMAL(18,2) AS ad_revenue,
         sum(sales)::DECIMAL(18,2) AS sales, sum(n)::BIGINT AS n_orders
  FROM parts GROUP BY 1, 2, 3
)
SELECT store, channel_id::INT AS channel_id, day, ad_cost, ad_revenue, sales, n_orders,
       CASE WHEN ad_cost <> 0 THEN ad_revenue::DOUBLE / ad_cost::DOUBLE END AS roas
FROM g
"""

PERIOD_FILTER = f"""
WITH {_ORDERS}
SELECT store, order_id, channel_id, customer_id, created_at, status, goods_amount, buyer_paid, origin FROM orders
WHERE created_at BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
"""

ML_ADS_LOAD = f"""
WITH ml AS ({ML_AD_METRICS}),
ml_rows AS (
  SELECT store, metric_date, campaign_id, campaign_name, impressions, clicks, cost, revenue FROM ml
  QUALIFY row_number() OVER (PARTITION BY store, metric_date, campaign_id ORDER BY page_seq DESC, position DESC) = 1
)
SELECT * FROM ml_rows UNION ALL SELECT * FROM ({ADS_ACCOUNT_FALLBACK})
"""

SHOPEE_ADS_LOAD = f"""
SELECT * FROM ({SUM_SHOPEE_ADS})
QUALIFY row_number() OVER (PARTITION BY store, metric_date, campaign_id ORDER BY campaign_name DESC) = 1
"""

OPERATING_COSTS_LOAD = MONTHLY_OPERATING_COSTS

CAMPAIGN_WINDOWS = f"""
WITH ml AS ({SCAN_ML_ADS}), shp AS ({SCAN_SHOPEE_ADS}),
camps AS (SELECT store, 1 AS channel_id, campaign_id FROM ml UNION ALL SELECT store, 2, source_id FROM shp),
days AS (SELECT 1 AS channel_id, d::DATE AS period_from, d::DATE AS period_to
         FROM generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY) g(d)),
wins AS (SELECT 2 AS channel_id, greatest(DATE '2025-01-01', e - INTERVAL 14 DAY)::DATE AS period_from,
                e::DATE AS period_to
         FROM generate_series(DATE '2026-06-30', DATE '2025-01-01', -INTERVAL 15 DAY) g(e)),
spine AS (SELECT * FROM days UNION ALL SELECT * FROM wins),
counts AS (
  SELECT store, channel_id, campaign_id, request_from, request_to, count(DISTINCT (page_seq, position)) AS n
  FROM ad_metric_records GROUP BY ALL
)
SELECT c.store, c.channel_id, c.campaign_id, s.period_from, s.period_to, coalesce(n.n, 0)::BIGINT AS n_records
FROM camps c JOIN spine s USING (channel_id)
LEFT JOIN counts n ON n.store = c.store AND n.channel_id = c.channel_id AND n.campaign_id = c.campaign_id
                  AND n.request_from = s.period_from AND n.request_to = s.period_to
"""

NORMALIZE_SKU = f"""
WITH raw AS (
  SELECT store, unnest(order_items).item.seller_sku AS raw_sku FROM ml_order_records
  UNION ALL SELECT store, unnest(item_list).item_sku FROM shopee_order_details
  UNION ALL SELECT store, sku FROM cost_lists
)
SELECT store, raw_sku, {_norm('raw_sku')} AS sku, count(*) AS n_occurrences
FROM raw WHERE raw_sku IS NOT NULL GROUP BY store, raw_sku
"""

FEE_ID = f"""
WITH {_FEES}
SELECT store, fee_id, channel_id, order_id, category FROM fees
"""

ORACLES.update(
    {
        "order_margin": ORDER_MARGIN,
        "monthly_store_totals": MONTHLY_STORE_TOTALS,
        "ad_return_by_day": AD_RETURN_BY_DAY,
        "ml_ads_load": ML_ADS_LOAD,
        "shopee_ads_load": SHOPEE_ADS_LOAD,
        "operating_costs_load": OPERATING_COSTS_LOAD,
        "campaign_windows": CAMPAIGN_WINDOWS,
        "normalize_sku": NORMALIZE_SKU,
        "ml_orders": ML_ORDERS_TO_STAR,
        "shopee_orders": SHOPEE_ORDERS_TO_STAR,
        "fee_id": FEE_ID,
    }
)

# -- second loads: the same statements over the rows landed before and after a cut -----------------

_CUT = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def _landed_split(sql: str, tables: list[str], op: str) -> str:
    """``sql`` with each of ``tables`` limited to rows whose landed_at compares to the cut by ``op``."""
    for t in tables:
        sql = re.sub(
            rf"\b(FROM|JOIN)\s+{t}\b",
            rf"\1 (SELECT * FROM {t} WHERE landed_at {op} {_CUT}) AS {t}",
            sql,
        )
    return sql


_ORDER_TABLES = ["ml_order_records", "shopee_order_details"]
_AD_TABLES = ["ad_metric_records", "ad_account_metrics"]

UPSERT_AD_METRICS = f"""
WITH a AS ({_landed_split(UNION_AD_METRICS, _AD_TABLES, '<')}),
b AS ({_landed_split(UNION_AD_METRICS, _AD_TABLES, '>=')})
SELECT * FROM b
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.store = a.store AND b.metric_date = a.metric_date AND b.campaign_id = a.campaign_id)
"""

UPSERT_OPERATING_COSTS = f"""
WITH a AS ({_landed_split(MONTHLY_OPERATING_COSTS, ['billing_charges'], '<')}),
b AS ({_landed_split(MONTHLY_OPERATING_COSTS, ['billing_charges'], '>=')})
SELECT * FROM b
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.store = a.store AND b.metric_date = a.metric_date AND b.cost_type = a.cost_type)
"""

UPSERT_PRODUCTS = f"""
WITH stored AS ({_landed_split(UPDATE_PRODUCT_COSTS, _ORDER_TABLES, '<')}),
batch AS ({_landed_split(CONSOLIDATE_PRODUCTS, _ORDER_TABLES, '>=')})
SELECT b.store, b.product_id, b.sku, b.description, coalesce(s.unit_cost, b.unit_cost) AS unit_cost
FROM batch b LEFT JOIN stored s ON s.store = b.store AND s.product_id = b.product_id
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM batch b WHERE b.store = s.store AND b.product_id = s.product_id)
"""

_HISTORY_ORDERS = _landed_split(UNION_CHANNELS, _ORDER_TABLES, "<")
_NEW_ORDERS = _landed_split(UNION_CHANNELS, _ORDER_TABLES, ">=")

INCREMENTAL_ORDERS = f"""
WITH h AS ({_HISTORY_ORDERS}),
cur AS (SELECT store, channel_id, max(created_at) AS cursor FROM h WHERE created_at IS NOT NULL GROUP BY 1, 2),
n AS ({_NEW_ORDERS})
SELECT n.store, n.channel_id, n.order_id, n.created_at, n.status
FROM n LEFT JOIN cur c ON c.store = n.store AND c.channel_id = n.channel_id
WHERE n.created_at IS NOT NULL AND (
  (c.cursor IS NOT NULL AND n.created_at >= c.cursor)
  OR (c.cursor IS NULL AND n.channel_id = 1)
  OR (c.cursor IS NULL AND n.channel_id = 2 AND n.created_at >= {_CUT} - INTERVAL 15 DAY))
"""

ORACLES.update(
    {
        "upsert_ad_metrics": UPSERT_AD_METRICS,
        "upsert_operating_costs": UPSERT_OPERATING_COSTS,
        "upsert_products": UPSERT_PRODUCTS,
    }
)

_ML = ["ml_order_records"]


def _newer_wins(a: str, b: str, keys: list[str]) -> str:
    match = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in keys)
    return f"""
WITH a AS ({a}), b AS ({b})
SELECT * FROM b
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE {match})
"""


UPSERT_CUSTOMERS = _newer_wins(
    _landed_split(LAST_CUSTOMER, _ML, "<"), _landed_split(LAST_CUSTOMER, _ML, ">="), ["store", "customer_id"]
)

UPSERT_LISTINGS = _newer_wins(
    _landed_split(LAST_LISTING, _ML, "<"), _landed_split(LAST_LISTING, _ML, ">="), ["store", "listing_id"]
)

UPSERT_ORDERS = f"""
WITH a AS ({_landed_split(ML_ORDERS_TO_STAR, _ML, '<')}),
b AS ({_landed_split(ML_ORDERS_TO_STAR, _ML, '>=')})
SELECT coalesce(a.store, b.store) AS store, coalesce(a.order_id, b.order_id) AS order_id,
       CASE WHEN a.order_id IS NOT NULL THEN a.customer_id ELSE b.customer_id END AS customer_id,
       1 AS channel_id,
       CASE WHEN a.order_id IS NOT NULL THEN a.created_at ELSE b.created_at END AS created_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.status ELSE a.status END AS status,
       CASE WHEN a.order_id IS NOT NULL THEN a.goods_amount ELSE b.goods_amount END AS goods_amount,
       CASE WHEN b.order_id IS NOT NULL THEN b.buyer_paid ELSE a.buyer_paid END AS buyer_paid,
       CASE WHEN b.order_id IS NOT NULL THEN b.origin ELSE a.origin END AS origin
FROM a FULL OUTER JOIN b ON a.store = b.store AND a.order_id = b.order_id
"""

_ML_MERGED = f"""
SELECT store, order_id, listing_id, sum(quantity)::BIGINT AS quantity, max(unit_price)::DECIMAL(18,2) AS unit_price
FROM ({ML_ITEMS}) GROUP BY 1, 2, 3
"""


def _replaced(children: str) -> str:
    return f"""
WITH a AS ({_landed_split(children, _ML, '<')}),
b AS ({_landed_split(children, _ML, '>=')}),
b_orders AS (SELECT DISTINCT store, id AS order_id FROM ml_order_records WHERE landed_at >= {_CUT})
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b_orders o WHERE o.store = a.store AND o.order_id = a.order_id)
UNION ALL
SELECT * FROM b
"""


REPLACE_ORDER_ITEMS = _replaced(_ML_MERGED)
REPLACE_ORDER_FEES = _replaced(ML_FEES)

ORACLES.update(
    {
    }
)

# -- product reports --------------------------------------------------------------------------------

_UTC_MONTH = "date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE"

FEE_LEDGER_BY_MONTH = f"""
WITH {_ORDERS}, {_FEES},
sales AS (SELECT store, channel_id, {_UTC_MONTH} AS month, sum(buyer_paid) AS sales FROM orders GROUP BY ALL),
f AS (
  SELECT store, channel_id, date_trunc('month', fee_date)::DATE AS month, category, sum(amount)::DECIMAL(18,2) AS amount
  FROM fees WHERE fee_date IS NOT NULL GROUP BY ALL
)
SELECT f.store, f.channel_id, f.month, f.category, f.amount, coalesce(s.sales, 0)::DECIMAL(18,2) AS sales,
       CASE WHEN s.sales <> 0 THEN f.amount::DOUBLE / s.sales::DOUBLE END AS share
FROM f LEFT JOIN sales s USING (store, channel_id, month)
"""

CAMPAIGN_DAILY_ROAS = f"""
SELECT store, metric_date, campaign_id, CASE WHEN starts_with(campaign_id, 'SHP_') THEN 2 ELSE 1 END AS channel_id,
       campaign_name, campaign_id = 'CONSOLIDADO' AS is_account_total, cost, revenue,
       CASE WHEN cost <> 0 THEN revenue::DOUBLE / cost::DOUBLE END AS roas
FROM ({UNION_AD_METRICS})
"""

# Every line of both channels at its own price, with the product of its listing.
_PRODUCT_LINES = f"""
raw AS (
  SELECT store, 1 AS channel_id, order_id, listing_id, quantity, unit_price FROM ({ML_ITEMS})
  UNION ALL
  SELECT store, 2, order_id, listing_id, quantity, unit_price FROM ({SHOPEE_ITEMS})
),
skus AS ({VALID_PRODUCT_SKUS}),
sold AS (SELECT raw.*, skus.product_sku AS product_id FROM raw JOIN skus USING (store, channel_id, listing_id))"""

PRODUCT_MARGIN_BY_MONTH = f"""
WITH {_ORDERS}, {_PRODUCT_LINES}, products AS ({UPDATE_PRODUCT_COSTS}),
per AS (
  SELECT store, product_id, {_UTC_MONTH} AS month, sum(quantity)::BIGINT AS units,
         sum(quantity * unit_price)::DECIMAL(18,2) AS revenue
  FROM sold JOIN orders USING (store, channel_id, order_id) WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT store, product_id, month, units, revenue, (units * unit_cost)::DECIMAL(18,2) AS product_cost,
       (revenue - units * unit_cost)::DECIMAL(18,2) AS margin
FROM per JOIN products USING (store, product_id)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_PRODUCT_LINES},
b AS (SELECT DISTINCT store, channel_id, order_id, product_id FROM sold),
one AS (SELECT store, product_id, count(*) AS n FROM b GROUP BY ALL),
every AS (SELECT store, count(DISTINCT (channel_id, order_id)) AS n_orders FROM b GROUP BY ALL),
two AS (
  SELECT x.store, x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_together
  FROM b x JOIN b y ON x.store = y.store AND x.channel_id = y.channel_id AND x.order_id = y.order_id
                   AND x.product_id < y.product_id
  GROUP BY ALL
)
SELECT two.store, product_a, product_b, n_together, a.n AS n_a, b2.n AS n_b,
       n_together::DOUBLE * n_orders / (a.n::DOUBLE * b2.n) AS lift
FROM two JOIN every USING (store)
JOIN one a ON a.store = two.store AND a.product_id = product_a
JOIN one b2 ON b2.store = two.store AND b2.product_id = product_b
"""

# Compares every title without a product with every other title of its store.
SUGGEST_SKUS = f"""
WITH {_LISTINGS}, {_PRODUCT_LINES},
units AS (SELECT store, channel_id, listing_id, sum(quantity)::BIGINT AS units FROM raw GROUP BY ALL),
w AS (
  SELECT l.store, l.channel_id, l.listing_id, l.title, skus.product_sku AS product_id,
         list_distinct(regexp_extract_all(strip_accents(lower(coalesce(l.title, ''))), '[\\pL\\p{{Nd}}]+')) AS words
  FROM listings l LEFT JOIN skus USING (store, channel_id, listing_id)
),
known AS (SELECT DISTINCT store, product_id, words FROM w WHERE product_id IS NOT NULL AND len(words) > 0),
scored AS (
  SELECT q.store, q.channel_id, q.listing_id, k.product_id,
         max(len(list_intersect(q.words, k.words))::DOUBLE / len(list_distinct(q.words || k.words))) AS similarity
  FROM w q JOIN known k ON k.store = q.store WHERE q.product_id IS NULL AND len(q.words) > 0 GROUP BY ALL
),
best AS (
  SELECT store, channel_id, listing_id, min(product_id) AS product_id, min(similarity) AS similarity, count(*) AS n_equal
  FROM (SELECT * FROM scored WHERE similarity >= 0.5
        QUALIFY similarity = max(similarity) OVER (PARTITION BY store, channel_id, listing_id))
  GROUP BY ALL
)
SELECT w.store, w.channel_id, w.listing_id, w.title, coalesce(u.units, 0) AS units, b.product_id, b.similarity,
       coalesce(b.n_equal, 0) AS n_equal
FROM w LEFT JOIN units u USING (store, channel_id, listing_id) LEFT JOIN best b USING (store, channel_id, listing_id)
WHERE w.product_id IS NULL
"""

ORACLES.update(
    {
        "fee_ledger_by_month": FEE_LEDGER_BY_MONTH,
        "campaign_daily_roas": CAMPAIGN_DAILY_ROAS,
        "product_margin_by_month": PRODUCT_MARGIN_BY_MONTH,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
        "suggest_skus": SUGGEST_SKUS,
    }
)
