WITH all_orders AS {{upsert_late_orders}},
all_shipments AS {{shipments_with_late_rows}},
later AS (WITH raw_orders AS (FROM all_orders), raw_fulfillment AS (FROM all_shipments) FROM {{mart_fill_rate}})
SELECT later.*,
       CASE WHEN earlier.fill_rate_id IS NULL THEN 'inserted'
            WHEN earlier.total_ordered_qty = later.total_ordered_qty
                 AND earlier.total_shipped_qty = later.total_shipped_qty THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM later LEFT JOIN {{mart_fill_rate}} earlier USING (product_code, region)
