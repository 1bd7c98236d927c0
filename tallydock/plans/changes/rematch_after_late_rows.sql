WITH all_orders AS {{upsert_late_orders}},
all_shipments AS {{shipments_with_late_rows}},
later AS (WITH raw_orders AS (FROM all_orders), raw_fulfillment AS (FROM all_shipments) FROM {{linked_shipments}})
SELECT fulfillment_id, earlier.match_type AS old_match_type, earlier.order_id AS old_order_id,
       later.match_type AS new_match_type, later.order_id AS new_order_id
FROM later LEFT JOIN {{linked_shipments}} earlier USING (fulfillment_id)
WHERE old_match_type IS DISTINCT FROM new_match_type OR old_order_id IS DISTINCT FROM new_order_id
