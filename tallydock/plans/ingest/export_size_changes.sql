SELECT feed, export_date, count(*) AS record_count,
       lag(count(*)) OVER (PARTITION BY feed ORDER BY export_date) AS previous_count,
       (record_count - previous_count) / previous_count AS change_share,
       coalesce(abs(change_share) > 0.2, false) AS is_suspect
FROM (SELECT 'orders' AS feed, export_date FROM order_export
      UNION ALL SELECT 'fulfillment', export_date FROM fulfillment_export)
GROUP BY feed, export_date
