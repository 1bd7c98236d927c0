-- Every raw order row with its two dates as staging reads them.
SELECT *,
       CASE WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{1,2}-\d{1,2}')
                 AND order_date NOT LIKE '%0000%'
            THEN try_strptime(order_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS parsed_order_date,
       CASE WHEN regexp_full_match(requested_ship_date, '\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{1,2}-\d{1,2}')
                 AND requested_ship_date NOT LIKE '%0000%'
            THEN try_strptime(requested_ship_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS parsed_requested_date
FROM raw_orders
