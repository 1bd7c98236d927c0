WITH fulfillment_records AS (FROM fulfillment_export) FROM {{checked_fulfillment_records}}
