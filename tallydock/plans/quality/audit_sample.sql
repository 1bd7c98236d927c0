SELECT fulfillment_id, match_type, date_trunc('month', ship_date)::DATE AS ship_month, order_id,
       row_number() OVER (stratum ORDER BY md5(fulfillment_id), fulfillment_id)::INT AS draw_no,
       count(*) OVER stratum AS stratum_size
FROM {{linked_shipments}}
WINDOW stratum AS (PARTITION BY match_type, date_trunc('month', ship_date))
QUALIFY draw_no <= 25
