SELECT export_date, clean_fulfillment_id AS fulfillment_id, count(*) AS occurrences,
       count(*) - 1 AS warning_count, min(row_id) AS first_row_id
FROM {{checked_fulfillment_export}}
WHERE clean_fulfillment_id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
