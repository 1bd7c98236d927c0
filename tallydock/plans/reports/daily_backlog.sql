WITH movements(canonical_sku, activity_date, ordered, shipped) AS (
    SELECT canonical_sku, order_date, ordered_qty, 0 FROM {{stg_orders}}
    UNION ALL SELECT canonical_sku, ship_date, 0, shipped_qty FROM {{stg_fulfillment}}
)
SELECT canonical_sku, activity_date, sum(ordered)::BIGINT AS ordered_qty, sum(shipped)::BIGINT AS shipped_qty,
       (sum(sum(ordered - shipped)) OVER (PARTITION BY canonical_sku ORDER BY activity_date))::BIGINT AS backlog_qty
FROM movements
WHERE activity_date IS NOT NULL
GROUP BY 1, 2
