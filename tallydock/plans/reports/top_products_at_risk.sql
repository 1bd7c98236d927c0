SELECT region, row_number() OVER (PARTITION BY region ORDER BY qty_at_risk DESC, canonical_sku)::INT AS risk_rank,
       canonical_sku, qty_at_risk, order_rows, qty_at_risk / sum(qty_at_risk) OVER (PARTITION BY region) AS region_share
FROM (SELECT region, canonical_sku, sum(shortfall_qty)::BIGINT AS qty_at_risk, count(*) AS order_rows
      FROM {{order_fill_status}} WHERE shortfall_qty > 0 GROUP BY 1, 2)
QUALIFY risk_rank <= 10
