SELECT *, 'kept' AS origin FROM raw_orders ANTI JOIN late_orders USING (order_id)
UNION ALL
SELECT * EXCLUDE (arrival_id, arrived_at), if(order_id IN (SELECT order_id FROM raw_orders), 'updated', 'inserted')
FROM late_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, arrival_id DESC) = 1
