SELECT order_id, customer_code, customer_name, product_code,
       upper(regexp_replace(translate(product_code, '-', ''), '^ +| +$', '', 'g')) AS canonical_sku,
       product_description, ordered_qty, parsed_order_date AS order_date,
       parsed_requested_date AS requested_ship_date, ifnull(region, 'UNKNOWN') AS region, rep_id
FROM {{parsed_orders}}
