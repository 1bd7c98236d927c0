SELECT 'stg_orders' AS table_name, 'region' AS column_name, region AS bad_value, count(*) AS occurrences
FROM {{stg_orders}} WHERE region NOT IN ('SOUTH', 'NORTHEAST', 'MIDWEST', 'WEST', 'SOUTHEAST', 'UNKNOWN') GROUP BY 3
UNION ALL
SELECT 'stg_fulfillment', 'carrier', carrier, count(*)
FROM {{stg_fulfillment}} WHERE carrier NOT IN ('FedEx', 'UPS') GROUP BY 3
UNION ALL
SELECT model, 'match_type', match_type, count(*)
FROM (SELECT 'order_match_map' AS model, match_type FROM {{order_match_map}}
      UNION ALL SELECT 'orders_fulfillment_joined', match_type FROM {{orders_fulfillment_joined}})
WHERE match_type NOT IN ('direct', 'inferred', 'unmatched_order', 'unmatched_fulfillment') GROUP BY 1, 3
