-- One row for each order id that the match map leaves unmatched.
FROM {{mart_unfulfilled_orders}}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date NULLS LAST, ordered_qty, canonical_sku) = 1
