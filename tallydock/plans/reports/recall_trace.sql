WITH buyers AS (
    SELECT order_id, min(customer_code) AS buyer FROM raw_orders GROUP BY 1 HAVING count(DISTINCT customer_code) = 1
)
SELECT canonical_sku, ifnull(buyer, customer_code) AS customer_code, count(*) AS shipments,
       sum(shipped_qty)::BIGINT AS shipped_qty, sum(if(buyer IS NULL, 0, shipped_qty))::BIGINT AS referenced_qty,
       count(*) FILTER (delivery_confirmed IS NOT TRUE) AS unconfirmed_shipments,
       min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date
FROM {{stg_fulfillment}}
LEFT JOIN buyers ON order_ref = order_id
LEFT JOIN {{account_customer_crosswalk}} USING (account_id)
GROUP BY 1, 2
