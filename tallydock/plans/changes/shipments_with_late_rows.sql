-- The raw shipment rows, and each late arrival once.
FROM raw_fulfillment
UNION ALL SELECT * EXCLUDE (arrival_id, arrived_at) FROM (SELECT DISTINCT * FROM late_fulfillment)
