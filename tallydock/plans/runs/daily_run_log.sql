WITH ordered AS (
    SELECT export_date, count(*) AS records, bool_or(len(violations) > 0) AS rejected,
           count(DISTINCT typed.order_id) = count(*) AS sound
    FROM {{checked_order_export}} GROUP BY 1
),
-- The date is made part of the id, so that each export is deduplicated on its own.
raw_fulfillment AS (
    SELECT * REPLACE (export_date || fulfillment_id AS fulfillment_id)
    FROM (SELECT export_date, violations, typed.* FROM {{checked_fulfillment_export}})
),
shipped AS (
    SELECT export_date, count(*) AS records, bool_or(len(violations) > 0) AS rejected,
           bool_and(version_rank > 1 OR parsed_date IS NOT NULL) AS sound
    FROM {{parsed_fulfillment}} GROUP BY 1
)
SELECT export_date, ifnull(ordered.records, 0) AS order_records, ifnull(shipped.records, 0) AS fulfillment_records,
       CASE WHEN ordered.rejected THEN 'orders_rejected' WHEN shipped.rejected THEN 'fulfillment_rejected'
            WHEN ordered.sound AND shipped.sound THEN 'published' ELSE 'checks_failed' END AS status,
       max(if(status = 'published', export_date, NULL)) OVER (ORDER BY export_date) AS serving_date
FROM ordered FULL JOIN shipped USING (export_date)
