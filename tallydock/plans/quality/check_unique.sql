SELECT table_name, column_name, value AS key_value, count(*) AS occurrences
FROM {{all_tables_by_column}}
WHERE value IS NOT NULL
  AND table_name || '.' || column_name IN (
      'raw_orders.order_id', 'stg_orders.order_id', 'stg_fulfillment.fulfillment_id', 'mart_fill_rate.fill_rate_id',
      'mart_unfulfilled_orders.order_id', 'mart_unmatched_fulfillments.fulfillment_id')
GROUP BY ALL
HAVING count(*) > 1
