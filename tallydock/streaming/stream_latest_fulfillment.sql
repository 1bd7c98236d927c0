FROM {{stg_fulfillment}}
JOIN (SELECT fulfillment_id, count(*) AS rows_seen FROM raw_fulfillment GROUP BY 1) USING (fulfillment_id)
