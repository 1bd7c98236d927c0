WITH filled(table_name, names) AS (VALUES
    ('raw_orders', 'order_id customer_code product_code ordered_qty order_date'),
    ('raw_fulfillment', 'fulfillment_id sku shipped_qty'),
    ('stg_orders', 'order_id customer_code product_code canonical_sku ordered_qty order_date region'),
    ('stg_fulfillment', 'fulfillment_id raw_sku canonical_sku shipped_qty ship_date'),
    ('order_match_map', 'match_type'),
    ('orders_fulfillment_joined', 'match_type fill_qty'),
    ('mart_fill_rate', 'fill_rate_id product_code region total_ordered_qty total_shipped_qty fill_rate_pct'),
    ('mart_unfulfilled_orders', 'order_id qty_at_risk customer_code product_code region'),
    ('mart_unmatched_fulfillments', 'fulfillment_id sku shipped_qty volume_at_risk')
)
SELECT table_name, column_name, count(cell.column_name) AS row_count, row_count - count(value) AS null_count
FROM (SELECT table_name, unnest(string_split(names, ' ')) AS column_name FROM filled)
LEFT JOIN {{all_tables_by_column}} cell USING (table_name, column_name)
GROUP BY table_name, column_name
