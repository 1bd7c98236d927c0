-- Stated unit by unit.
WITH ordered_units AS (
    SELECT order_id, canonical_sku,
           row_number() OVER (PARTITION BY canonical_sku ORDER BY order_date NULLS LAST, order_id) AS unit
    FROM (SELECT *, unnest(range(ordered_qty)) FROM {{leftover_orders}})
),
shipped_units AS (
    SELECT fulfillment_id, canonical_sku,
           row_number() OVER (PARTITION BY canonical_sku ORDER BY ship_date NULLS LAST, fulfillment_id) AS unit
    FROM (SELECT *, unnest(range(shipped_qty)) FROM {{leftover_shipments}})
)
SELECT fulfillment_id, order_id, canonical_sku, count(*) AS allocated_qty
FROM ordered_units JOIN shipped_units USING (canonical_sku, unit)
GROUP BY ALL
