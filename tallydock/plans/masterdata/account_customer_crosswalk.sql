SELECT account_id, first(customer_code ORDER BY tied_orders DESC, customer_code) AS customer_code,
       max(tied_orders) AS supporting_orders, sum(tied_orders)::BIGINT AS total_orders,
       supporting_orders / total_orders AS support_share, count(*) AS customer_count
FROM {{account_evidence}}
GROUP BY account_id
