SELECT fulfillment_id, lag(fulfillment_id) OVER series AS previous_fulfillment_id, order_ref, canonical_sku,
       shipped_qty, ship_date, (ship_date - lag(ship_date) OVER series)::INT AS days_apart
FROM {{stg_fulfillment}}
WHERE order_ref IS NOT NULL AND ship_date IS NOT NULL
WINDOW series AS (PARTITION BY order_ref, canonical_sku, shipped_qty ORDER BY ship_date, fulfillment_id)
QUALIFY days_apart <= 3
