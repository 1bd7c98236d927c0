SELECT fulfillment_id, parsed_ref AS order_ref, account_id, sku AS raw_sku, parsed_sku AS canonical_sku,
       shipped_qty, parsed_date AS ship_date, carrier, delivery_confirmed, notes,
       rows_seen > 1 AS _is_duplicate, regexp_matches(notes, '(?i)partial') AS is_partial_shipment
FROM {{parsed_fulfillment}}
WHERE version_rank = 1
