WITH turns AS (
    SELECT order_id, export_date, present, clean_ordered_qty, clean_requested_ship_date, clean_region,
           (present, clean_ordered_qty, clean_requested_ship_date, clean_region) AS state
    FROM {{orders_by_export}}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY export_date)
)
SELECT order_id, export_date AS valid_from,
       lead(export_date) OVER (PARTITION BY order_id ORDER BY export_date) AS valid_to,
       clean_ordered_qty AS ordered_qty, clean_requested_ship_date AS requested_ship_date, clean_region AS region
FROM turns
QUALIFY present
