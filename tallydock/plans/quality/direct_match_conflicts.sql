SELECT fulfillment_id, order_id, o.canonical_sku AS order_sku, s.canonical_sku AS shipment_sku,
       order_sku <> shipment_sku AS sku_differs, ifnull(ship_date < order_date, false) AS shipped_before_order,
       shipped_qty > ordered_qty AS exceeds_order
FROM {{stg_fulfillment}} s JOIN {{stg_orders}} o ON order_id = order_ref
WHERE sku_differs OR shipped_before_order OR exceeds_order
