WITH all_rows AS {{shipments_with_late_rows}}
FROM (WITH raw_fulfillment AS (FROM all_rows) FROM {{stg_fulfillment}})
