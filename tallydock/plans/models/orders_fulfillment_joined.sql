SELECT link.match_type, ordered.*, fulfillment_id, raw_sku, shipped_qty, ship_date, carrier,
       delivery_confirmed, is_partial_shipment, _is_duplicate, notes,
       ifnull(shipped_qty, 0) AS fill_qty,
       fill_qty / nullif(ordered_qty, 0) AS fill_rate,
       fill_qty > ifnull(ordered_qty, 0) AS is_overfilled
FROM {{order_match_map}} link
LEFT JOIN {{stg_fulfillment}} shipped USING (fulfillment_id)
LEFT JOIN {{stg_orders}} ordered ON ordered.order_id = link.order_id
