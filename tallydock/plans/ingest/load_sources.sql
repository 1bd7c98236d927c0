WITH records AS (
    SELECT export_date, 'orders' AS feed, row_id, len(violations) > 0 AS bad FROM {{checked_order_export}}
    UNION ALL
    SELECT export_date, 'fulfillment', row_id, len(violations) > 0 FROM {{checked_fulfillment_export}}
),
loads AS (
    SELECT export_date, feed, count(row_id) AS record_count, count(row_id) FILTER (bad) AS bad_records,
           min(row_id) FILTER (bad) AS first_bad_row_id,
           if(sum(bad_records) OVER (PARTITION BY export_date) = 0, 'loaded', 'rejected') AS status
    FROM (SELECT DISTINCT export_date, unnest(['orders', 'fulfillment']) AS feed FROM records)
    LEFT JOIN records USING (export_date, feed)
    GROUP BY export_date, feed
)
SELECT *, ifnull(last(if(status = 'loaded', record_count, NULL) IGNORE NULLS)
                 OVER (PARTITION BY feed ORDER BY export_date), 0) AS table_rows
FROM loads
