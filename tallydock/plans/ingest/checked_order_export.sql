WITH order_records AS (FROM order_export) FROM {{checked_order_records}}
