-- The staged order rows that no staged shipment refers to.
SELECT o.* FROM {{stg_orders}} o ANTI JOIN {{stg_fulfillment}} s ON s.order_ref = o.order_id
