SELECT fulfillment_id, canonical_sku, order_ref, shipped_qty AS volume_at_risk, ifnull(n, 0) AS open_orders,
       CASE WHEN order_ref IS NOT NULL THEN 'dangling_reference'
            WHEN canonical_sku NOT IN (SELECT canonical_sku FROM {{stg_orders}}) THEN 'unknown_sku'
            WHEN n IS NULL THEN 'no_open_order' ELSE 'ambiguous' END AS reason
FROM {{linked_shipments}}
LEFT JOIN (SELECT canonical_sku, count(DISTINCT order_id) AS n FROM {{open_orders}} GROUP BY 1) USING (canonical_sku)
WHERE match_type = 'unmatched_fulfillment'
