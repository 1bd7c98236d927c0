SELECT region,
       CASE WHEN age IS NULL THEN 'no_date' WHEN age > 90 THEN 'over_90' WHEN age > 30 THEN '31-90'
            WHEN age > 7 THEN '8-30' WHEN age > 0 THEN '1-7' ELSE 'not_due' END AS age_bucket,
       count(*) AS order_rows, sum(if(shipments = 0, shortfall_qty, 0))::BIGINT AS unshipped_qty,
       sum(if(shipments > 0, shortfall_qty, 0))::BIGINT AS partial_qty, unshipped_qty + partial_qty AS qty_at_risk
FROM (SELECT *, DATE '2026-01-01' - requested_ship_date AS age FROM {{order_fill_status}})
WHERE shortfall_qty > 0
GROUP BY 1, 2
