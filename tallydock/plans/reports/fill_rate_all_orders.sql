SELECT group_level, if(group_level LIKE 'product%', canonical_sku, NULL) AS canonical_sku,
       if(group_level LIKE '%region', region, NULL) AS region, count(*) AS order_rows,
       sum(ordered_qty)::BIGINT AS ordered_qty, sum(filled_qty)::BIGINT AS filled_qty,
       sum(filled_qty) / sum(ordered_qty) AS fill_rate,
       sum(filled_qty) FILTER (shipments > 0) / sum(ordered_qty) FILTER (shipments > 0) AS matched_fill_rate
FROM (SELECT *, unnest(['product_region', 'product', 'region', 'total']) AS group_level FROM {{order_fill_status}})
WHERE ordered_qty > 0
GROUP BY 1, 2, 3
