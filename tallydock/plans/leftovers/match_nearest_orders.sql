SELECT fulfillment_id,
       row_number() OVER (PARTITION BY fulfillment_id ORDER BY order_date DESC, o.order_id DESC)::INT AS candidate_rank,
       o.order_id, (ship_date - order_date)::INT AS days_before, ordered_qty = shipped_qty AS same_qty
FROM {{leftover_shipments}} JOIN {{leftover_orders}} o USING (canonical_sku)
WHERE order_date <= ship_date
QUALIFY candidate_rank <= 3
