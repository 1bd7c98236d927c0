SELECT 'stg_orders' AS view_name, 'staging' AS schema_name, count(*) AS row_count, 11 AS column_count
FROM {{stg_orders}}
UNION ALL SELECT 'stg_fulfillment', 'staging', count(*), 12 FROM {{stg_fulfillment}}
UNION ALL SELECT 'mart_fill_rate', 'marts', count(*), 6 FROM {{mart_fill_rate}}
UNION ALL SELECT 'mart_unfulfilled_orders', 'marts', count(*), 11 FROM {{mart_unfulfilled_orders}}
UNION ALL SELECT 'mart_unmatched_fulfillments', 'marts', count(*), 8 FROM {{mart_unmatched_fulfillments}}
