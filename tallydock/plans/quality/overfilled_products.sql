SELECT canonical_sku AS product_code, region, sum(ordered_qty)::BIGINT AS total_ordered_qty,
       sum(fill_qty)::BIGINT AS total_shipped_qty, total_shipped_qty - total_ordered_qty AS excess_qty,
       total_shipped_qty / total_ordered_qty AS uncapped_fill_rate, count(*) FILTER (is_overfilled) AS overfilled_rows
FROM {{orders_fulfillment_joined}}
WHERE match_type IN ('direct', 'inferred')
GROUP BY canonical_sku, region
HAVING total_ordered_qty > 0 AND total_shipped_qty > total_ordered_qty
