WITH shipped AS (
    SELECT order_id, count(*) AS lots, sum(shipped_qty)::BIGINT AS units,
           min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date
    FROM {{linked_shipments}} GROUP BY 1
)
SELECT order_id, customer_code, canonical_sku, region, order_date, requested_ship_date, ordered_qty,
       ifnull(lots, 0) AS shipments, ifnull(units, 0) AS shipped_qty,
       greatest(ordered_qty - shipped_qty, 0) AS shortfall_qty, ordered_qty - shortfall_qty AS filled_qty,
       first_ship_date, last_ship_date,
       CASE WHEN units < ordered_qty THEN 'partial' WHEN units = ordered_qty THEN 'complete'
            WHEN units > ordered_qty THEN 'overfilled' ELSE 'unfulfilled' END AS fill_status
FROM {{stg_orders}} LEFT JOIN shipped USING (order_id)
