WITH counted(table_name, check_name, column_name, observed) AS (
    SELECT 'raw_orders', 'row_count', '*', count(*) FROM raw_orders
    UNION ALL SELECT 'raw_fulfillment', 'row_count', '*', count(*) FROM raw_fulfillment
    UNION ALL SELECT 'stg_orders', 'null_primary_key', 'order_id', count(*) - count(order_id) FROM {{stg_orders}}
    UNION ALL SELECT 'stg_fulfillment', 'null_primary_key', 'fulfillment_id', count(*) - count(fulfillment_id)
              FROM {{stg_fulfillment}}
)
SELECT *, if(check_name = 'row_count', observed > 0, observed = 0) AS passed, 'error' AS severity FROM counted
