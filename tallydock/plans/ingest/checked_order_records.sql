-- Text order records from `order_records`, typed as `typed` and with each column's broken rule.
WITH stripped AS (
    SELECT *, nullif(regexp_replace(
                  COLUMNS('^(order_id|customer_code|product_code|ordered_qty|order_date|requested_ship_date|region)$'),
                  '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS "clean_\1"
    FROM order_records
),
raw_orders AS (
    SELECT stripped AS given, clean_order_date AS order_date, clean_requested_ship_date AS requested_ship_date,
           try_cast(regexp_extract(clean_order_id, '^[+-]?\d+$') AS BIGINT) AS id,
           try_cast(regexp_extract(clean_ordered_qty, '^[+-]?\d+$') AS BIGINT) AS qty
    FROM stripped
)
SELECT given.*,
       {order_id: id, customer_code: given.clean_customer_code, customer_name: nullif(given.customer_name, ''),
        product_code: given.clean_product_code, product_description: nullif(given.product_description, ''),
        ordered_qty: qty, order_date: given.clean_order_date,
        requested_ship_date: given.clean_requested_ship_date, region: given.clean_region,
        rep_id: nullif(given.rep_id, '')} AS typed,
       list_filter([
           ['order_id', CASE WHEN given.clean_order_id IS NULL THEN 'required' WHEN id IS NULL THEN 'integer' END,
            given.order_id],
           ['customer_code', if(given.clean_customer_code IS NULL, 'required', NULL), given.customer_code],
           ['product_code', if(given.clean_product_code IS NULL, 'required', NULL), given.product_code],
           ['ordered_qty', CASE WHEN qty IS NULL THEN 'integer' WHEN qty < 1 THEN 'positive' END, given.ordered_qty],
           ['order_date', CASE WHEN given.clean_order_date IS NULL THEN 'required'
                               WHEN parsed_order_date IS NULL THEN 'date_format' END, given.order_date],
           ['requested_ship_date',
            if(given.clean_requested_ship_date IS NOT NULL AND parsed_requested_date IS NULL, 'date_format', NULL),
            given.requested_ship_date],
           ['region',
            if(given.clean_region NOT IN ('SOUTH', 'NORTHEAST', 'MIDWEST', 'WEST', 'SOUTHEAST'), 'domain', NULL),
            given.region]
       ], lambda finding: finding[2] IS NOT NULL) AS violations
FROM {{parsed_orders}}
