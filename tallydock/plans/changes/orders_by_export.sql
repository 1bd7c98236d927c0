-- Every order id on every export date, with its standing record if it is present then.
WITH standing AS (
    SELECT typed.order_id AS order_id, * EXCLUDE (order_id) FROM {{checked_order_export}}
    WHERE typed.order_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY export_date, typed.order_id)
)
SELECT *, row_id IS NOT NULL AS present
FROM (SELECT DISTINCT order_id, unnest((SELECT list(DISTINCT export_date) FROM order_export)) AS export_date
      FROM standing)
LEFT JOIN standing USING (order_id, export_date)
