-- Stated pair by pair: an order is a candidate if no other shipment refers to it.
WITH shipped AS {{linked_shipments}},
ordered AS {{stg_orders}},
candidates AS (
    SELECT hidden.fulfillment_id, count(DISTINCT ordered.order_id) AS orders, min(ordered.order_id) AS guess
    FROM shipped hidden JOIN ordered USING (canonical_sku)
    WHERE NOT EXISTS (
        FROM shipped other WHERE other.order_ref = ordered.order_id AND other.fulfillment_id <> hidden.fulfillment_id)
    GROUP BY 1
)
SELECT date_trunc('month', ship_date)::DATE AS ship_month, count(*) AS shipments,
       count(*) FILTER (orders = 1 AND guess = order_id) AS recovered,
       count(*) FILTER (orders = 1 AND guess <> order_id) AS misattributed,
       count(*) FILTER (orders IS DISTINCT FROM 1) AS left_unmatched,
       recovered / nullif(recovered + misattributed, 0) AS recovered_share
FROM shipped LEFT JOIN candidates USING (fulfillment_id)
WHERE match_type = 'direct'
GROUP BY 1
