SELECT date_trunc('week', ship_date)::DATE AS week_start, count(*) AS shipments,
       count(*) FILTER (match_type = 'direct') AS direct_count,
       count(*) FILTER (match_type = 'inferred') AS inferred_count,
       count(*) FILTER (order_id IS NULL) AS unmatched_count, count(*) FILTER (order_ref IS NULL) AS without_reference,
       sum(if(order_id IS NULL, shipped_qty, 0))::BIGINT AS volume_at_risk, count(order_id) / count(*) AS match_rate
FROM {{linked_shipments}}
GROUP BY 1
