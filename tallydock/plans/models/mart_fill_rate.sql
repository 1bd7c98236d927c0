SELECT md5(canonical_sku || '-' || region) AS fill_rate_id, canonical_sku AS product_code, region,
       sum(ordered_qty)::BIGINT AS total_ordered_qty, sum(fill_qty)::BIGINT AS total_shipped_qty,
       least(ifnull(total_shipped_qty / nullif(total_ordered_qty, 0), 0), 1)::DOUBLE AS fill_rate_pct
FROM {{orders_fulfillment_joined}}
WHERE match_type IN ('direct', 'inferred')
GROUP BY canonical_sku, region
