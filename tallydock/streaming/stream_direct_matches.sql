SELECT DISTINCT fulfillment_id, order_id FROM {{parsed_fulfillment}} JOIN raw_orders ON order_id = parsed_ref
