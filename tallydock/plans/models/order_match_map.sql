-- Stated pair by pair, so that it doesn't share the per-SKU shortcut of the Spark plan.
WITH ordered AS {{stg_orders}},
shipped AS {{stg_fulfillment}},
pairs AS (
    SELECT order_id, fulfillment_id, 'direct' AS match_type
    FROM ordered JOIN shipped ON order_ref = order_id
    UNION ALL
    SELECT order_id, fulfillment_id, 'inferred'
    FROM {{open_orders}} JOIN shipped USING (canonical_sku)
    WHERE order_ref IS NULL
    QUALIFY count(DISTINCT order_id) OVER (PARTITION BY fulfillment_id) = 1
)
FROM pairs
UNION ALL SELECT order_id, NULL, 'unmatched_order' FROM ordered ANTI JOIN pairs USING (order_id)
UNION ALL SELECT NULL, fulfillment_id, 'unmatched_fulfillment' FROM shipped ANTI JOIN pairs USING (fulfillment_id)
