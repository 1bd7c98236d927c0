WITH good_orders AS (
    SELECT typed.* FROM {{checked_order_export}}
    WHERE len(violations) = 0 AND export_date = (SELECT max(export_date) FROM order_export)
),
raw_fulfillment AS (
    SELECT typed.* FROM {{checked_fulfillment_export}}
    WHERE len(violations) = 0 AND export_date = (SELECT max(export_date) FROM fulfillment_export)
),
raw_orders AS (FROM good_orders)
FROM {{mart_fill_rate}}
