SELECT ship_date, canonical_sku, count(*) AS shipments, sum(shipped_qty)::BIGINT AS shipped_qty,
       count(*) FILTER (is_partial_shipment) AS partial_shipments
FROM {{stg_fulfillment}}
GROUP BY 1, 2
