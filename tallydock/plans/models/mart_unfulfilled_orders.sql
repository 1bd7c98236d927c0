SELECT order_id, customer_code, customer_name, product_code, canonical_sku, region, ordered_qty,
       ordered_qty AS qty_at_risk, order_date, requested_ship_date, rep_id
FROM {{orders_fulfillment_joined}}
WHERE match_type = 'unmatched_order'
