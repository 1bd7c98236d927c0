SELECT order_id, count(*) AS row_count, count(DISTINCT raw_orders) AS version_count,
       CASE WHEN version_count = 1 THEN 'copies'
            WHEN count(DISTINCT (customer_code, upper(trim(translate(product_code, '-', ''), ' ')))) = 1 THEN 'amended'
            ELSE 'reused' END AS kind,
       list_where(
           ['customer_code', 'customer_name', 'order_date', 'ordered_qty', 'product_code', 'product_description',
            'region', 'rep_id', 'requested_ship_date'],
           [count(DISTINCT customer_code) > 1, count(DISTINCT [customer_name]) > 1, count(DISTINCT order_date) > 1,
            count(DISTINCT ordered_qty) > 1, count(DISTINCT product_code) > 1,
            count(DISTINCT [product_description]) > 1, count(DISTINCT [region]) > 1, count(DISTINCT [rep_id]) > 1,
            count(DISTINCT [requested_ship_date]) > 1]) AS conflicting_columns
FROM raw_orders
GROUP BY order_id
HAVING count(*) > 1
