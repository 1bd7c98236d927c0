SELECT if(fill_rate_pct < 0, 'fill_rate_non_negative', 'fill_rate_threshold') AS check_name,
       if(fill_rate_pct < 0, 'error', 'warn') AS severity, 'mart_fill_rate' AS table_name,
       'fill_rate_pct' AS column_name, fill_rate_id AS row_key, fill_rate_pct AS bad_value
FROM {{mart_fill_rate}} WHERE fill_rate_pct NOT BETWEEN 0 AND 1
UNION ALL
SELECT 'qty_at_risk_positive', 'error', 'mart_unfulfilled_orders', 'qty_at_risk', order_id::VARCHAR, qty_at_risk
FROM {{mart_unfulfilled_orders}} WHERE qty_at_risk <= 0
