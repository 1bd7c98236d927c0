WITH raw_fulfillment AS (
    SELECT *, make_timestamp(epoch_us(arrived_at)) AS arrived_utc, count(*) AS deliveries
    FROM late_fulfillment GROUP BY ALL
)
SELECT date_trunc('hour', arrived_utc) AS hour_start, count(*) AS record_count,
       sum(deliveries - 1)::BIGINT AS redeliveries, count(*) FILTER (parsed_ref IS NULL) AS without_reference,
       count(*) FILTER (arrived_utc::DATE - parsed_date > 7) AS stale_records, sum(shipped_qty)::BIGINT AS shipped_qty
FROM {{parsed_fulfillment}}
GROUP BY 1
