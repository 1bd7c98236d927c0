SELECT order_id, count(*) AS claim_count, sum(shipped_qty)::BIGINT AS claimed_qty,
       count(DISTINCT account_id) AS account_count, ordered_qty, claimed_qty > ordered_qty AS is_overclaimed
FROM {{linked_shipments}}
JOIN (SELECT order_id, max(ordered_qty) AS ordered_qty FROM raw_orders GROUP BY 1) USING (order_id)
WHERE match_type = 'inferred'
GROUP BY order_id, ordered_qty
HAVING count(*) > 1
