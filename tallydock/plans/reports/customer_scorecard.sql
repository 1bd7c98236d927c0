SELECT customer_code, count(*) AS order_rows, count(*) FILTER (shipments = 0) AS unfulfilled_orders,
       sum(shortfall_qty)::BIGINT AS qty_at_risk, sum(filled_qty) / sum(ordered_qty) AS fill_rate,
       count(requested_ship_date) AS dated_orders,
       count(*) FILTER (shortfall_qty = 0 AND last_ship_date <= requested_ship_date) AS on_time_in_full,
       on_time_in_full / nullif(dated_orders, 0) AS on_time_in_full_rate
FROM {{order_fill_status}}
WHERE ordered_qty > 0
GROUP BY customer_code
