-- Each staged shipment once, with its order and match type.
SELECT * FROM {{stg_fulfillment}} JOIN (SELECT DISTINCT * FROM {{order_match_map}}) USING (fulfillment_id)
