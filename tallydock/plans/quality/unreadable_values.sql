WITH parsed(table_name, column_name, bad_value, unreadable) AS (
    SELECT 'raw_orders', 'order_date', order_date, parsed_order_date IS NULL FROM {{parsed_orders}}
    UNION ALL SELECT 'raw_orders', 'requested_ship_date', requested_ship_date, parsed_requested_date IS NULL
              FROM {{parsed_orders}}
    UNION ALL SELECT 'raw_fulfillment', 'ship_date', ship_date, parsed_date IS NULL FROM {{parsed_fulfillment}}
    UNION ALL SELECT 'raw_fulfillment', 'order_ref', order_ref, parsed_ref IS NULL FROM {{parsed_fulfillment}}
)
SELECT table_name, column_name, bad_value, count(*) AS occurrences,
       if(column_name IN ('order_date', 'ship_date'), 'error', 'warn') AS severity
FROM parsed
WHERE unreadable AND bad_value IS NOT NULL
GROUP BY 1, 2, 3
