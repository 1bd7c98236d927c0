SELECT fulfillment_id, raw_sku AS sku, canonical_sku, shipped_qty, shipped_qty AS volume_at_risk,
       ship_date, carrier, notes
FROM {{orders_fulfillment_joined}}
WHERE match_type = 'unmatched_fulfillment'
