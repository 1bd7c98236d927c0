SELECT order_id, min(parsed_requested_date) + 7 AS deadline, min(parsed_date) AS first_ship_date
FROM {{parsed_orders}} LEFT JOIN {{parsed_fulfillment}} ON parsed_ref = order_id
GROUP BY order_id
HAVING deadline < DATE '2026-01-01' AND ifnull(first_ship_date > deadline, true)
