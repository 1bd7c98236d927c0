SELECT fulfillment_id, order_id, stated_qty, owed_qty, stated_qty = owed_qty AS agrees, is_partial_shipment
FROM (
    SELECT *, try_cast(regexp_extract(lower(notes), '(?:^|\D)(\d{1,9}) on backorder', 1) AS BIGINT) AS stated_qty,
           (ordered_qty - sum(shipped_qty) OVER (PARTITION BY order_id ORDER BY ship_date NULLS LAST, fulfillment_id))
               ::BIGINT AS owed_qty
    FROM {{stg_fulfillment}}
    JOIN (SELECT order_id, max(ordered_qty) AS ordered_qty FROM raw_orders GROUP BY 1) ON order_id = order_ref
)
WHERE stated_qty IS NOT NULL
