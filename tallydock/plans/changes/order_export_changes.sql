WITH compared AS (
    SELECT export_date, order_id, present, lag(present) OVER timeline AS was_present,
           [ifnull(field, '') FOR field IN [customer_code, customer_name, order_date, ordered_qty, product_code,
                                            product_description, region, rep_id, requested_ship_date]] AS fields
    FROM {{orders_by_export}}
    WINDOW timeline AS (PARTITION BY order_id ORDER BY export_date)
)
SELECT export_date, order_id,
       CASE WHEN NOT was_present THEN 'added' WHEN NOT present THEN 'removed' ELSE 'changed' END AS change_type,
       list_filter(['customer_code', 'customer_name', 'order_date', 'ordered_qty', 'product_code',
                    'product_description', 'region', 'rep_id', 'requested_ship_date'],
                   lambda name, n: present AND was_present AND fields[n] <> earlier[n]) AS changed_columns
FROM (SELECT *, lag(fields) OVER (PARTITION BY order_id ORDER BY export_date) AS earlier FROM compared)
WHERE present <> was_present OR fields <> earlier
