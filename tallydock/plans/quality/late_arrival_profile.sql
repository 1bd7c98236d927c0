WITH late_order_rows AS (WITH raw_orders AS (FROM late_orders) FROM {{parsed_orders}}),
late_shipment_rows AS (WITH raw_fulfillment AS (FROM late_fulfillment) FROM {{parsed_fulfillment}}),
deliveries AS (
    SELECT 'orders' AS feed, arrival_id, order_id IN (SELECT order_id FROM raw_orders) AS is_correction,
           make_timestamp(epoch_us(arrived_at))::DATE - parsed_order_date AS lag_days
    FROM late_order_rows
    UNION ALL
    SELECT 'fulfillment', arrival_id, fulfillment_id IN (SELECT fulfillment_id FROM raw_fulfillment),
           make_timestamp(epoch_us(arrived_at))::DATE - parsed_date
    FROM late_shipment_rows
)
SELECT feed, is_correction,
       CASE WHEN lag_days IS NULL THEN 'unknown' WHEN lag_days < 0 THEN 'early' WHEN lag_days < 2 THEN '0-1'
            WHEN lag_days < 8 THEN '2-7' WHEN lag_days < 31 THEN '8-30' WHEN lag_days < 91 THEN '31-90'
            ELSE 'over_90' END AS lag_bucket,
       count(DISTINCT arrival_id) AS arrivals, count(*) - arrivals AS redeliveries, max(lag_days)::INT AS max_lag_days
FROM deliveries
GROUP BY 1, 2, 3
