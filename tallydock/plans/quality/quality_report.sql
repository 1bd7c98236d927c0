WITH findings(table_name, column_name, check_name, failures) AS (
    SELECT table_name, column_name, 'not_null', null_count FROM {{check_not_null}}
    UNION ALL SELECT table_name, column_name, 'unique', 1 FROM {{check_unique}}
    UNION ALL SELECT table_name, column_name, 'accepted_values', 1 FROM {{check_accepted_values}}
    UNION ALL SELECT table_name, column_name, check_name, 1 FROM {{check_mart_ranges}}
    UNION ALL SELECT table_name, column_name, check_name, if(check_name = 'row_count', (NOT passed)::INT, observed)
              FROM {{check_assets}}
    UNION ALL VALUES
        ('raw_orders', 'order_id', 'unique', 0),
        ('stg_orders', 'order_id', 'unique', 0),
        ('stg_fulfillment', 'fulfillment_id', 'unique', 0),
        ('mart_fill_rate', 'fill_rate_id', 'unique', 0),
        ('mart_unfulfilled_orders', 'order_id', 'unique', 0),
        ('mart_unmatched_fulfillments', 'fulfillment_id', 'unique', 0),
        ('stg_orders', 'region', 'accepted_values', 0),
        ('stg_fulfillment', 'carrier', 'accepted_values', 0),
        ('order_match_map', 'match_type', 'accepted_values', 0),
        ('orders_fulfillment_joined', 'match_type', 'accepted_values', 0),
        ('mart_fill_rate', 'fill_rate_pct', 'fill_rate_non_negative', 0),
        ('mart_fill_rate', 'fill_rate_pct', 'fill_rate_threshold', 0),
        ('mart_unfulfilled_orders', 'qty_at_risk', 'qty_at_risk_positive', 0)
)
SELECT table_name, column_name, check_name, if(check_name = 'fill_rate_threshold', 'warn', 'error') AS severity,
       sum(failures)::BIGINT AS failures,
       CASE WHEN sum(failures) = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM findings
GROUP BY 1, 2, 3
