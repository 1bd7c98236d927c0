SELECT fulfillment_id, canonical_sku, count(DISTINCT order_id) AS candidate_count,
       if(candidate_count = 1, min(order_id), NULL) AS only_order_id
FROM {{stg_fulfillment}} LEFT JOIN {{open_orders}} USING (canonical_sku)
WHERE order_ref IS NULL
GROUP BY 1, 2
