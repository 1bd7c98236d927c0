-- The number of distinct orders that tie each account to each customer.
SELECT account_id, customer_code, count(DISTINCT order_id) AS tied_orders
FROM {{stg_fulfillment}} JOIN raw_orders ON order_id = order_ref
WHERE account_id IS NOT NULL
GROUP BY 1, 2
