-- Every value of the nine tables as text, with its table and column.
FROM (SELECT 'raw_orders' AS table_name, COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL FROM (SELECT 'raw_fulfillment' AS table_name, COLUMNS(*)::VARCHAR FROM raw_fulfillment)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL FROM (SELECT 'stg_orders' AS table_name, COLUMNS(*)::VARCHAR FROM {{stg_orders}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL FROM (SELECT 'stg_fulfillment' AS table_name, COLUMNS(*)::VARCHAR FROM {{stg_fulfillment}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL FROM (SELECT 'order_match_map' AS table_name, COLUMNS(*)::VARCHAR FROM {{order_match_map}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL FROM (SELECT 'orders_fulfillment_joined' AS table_name, COLUMNS(*)::VARCHAR
                FROM {{orders_fulfillment_joined}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL FROM (SELECT 'mart_fill_rate' AS table_name, COLUMNS(*)::VARCHAR FROM {{mart_fill_rate}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL FROM (SELECT 'mart_unfulfilled_orders' AS table_name, COLUMNS(*)::VARCHAR FROM {{mart_unfulfilled_orders}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL FROM (SELECT 'mart_unmatched_fulfillments' AS table_name, COLUMNS(*)::VARCHAR
                FROM {{mart_unmatched_fulfillments}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
