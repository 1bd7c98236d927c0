SELECT fulfillment_id, min(o.order_id) AS order_id, customer_code, canonical_sku
FROM {{leftover_shipments}}
JOIN {{account_customer_crosswalk}} USING (account_id)
JOIN {{mart_unfulfilled_orders}} o USING (customer_code, canonical_sku)
GROUP BY ALL
HAVING count(DISTINCT o.order_id) = 1
