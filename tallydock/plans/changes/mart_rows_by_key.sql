SELECT mart_name, row_key, count(*) AS row_count,
       sum(ordered)::BIGINT AS ordered_qty, sum(shipped)::BIGINT AS shipped_qty
FROM (
    SELECT 'mart_fill_rate', fill_rate_id, total_ordered_qty, total_shipped_qty FROM {{mart_fill_rate}}
    UNION ALL
    SELECT 'mart_unfulfilled_orders', order_id::VARCHAR, qty_at_risk, NULL FROM {{mart_unfulfilled_orders}}
    UNION ALL
    SELECT 'mart_unmatched_fulfillments', fulfillment_id, NULL, volume_at_risk FROM {{mart_unmatched_fulfillments}}
) marts(mart_name, row_key, ordered, shipped)
GROUP BY mart_name, row_key
