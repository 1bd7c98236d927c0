SELECT if(region = 'UNKNOWN', home_region, region) AS region, count(*) AS order_rows,
       count(*) FILTER (status.region = 'UNKNOWN' AND home_region <> 'UNKNOWN') AS assigned_rows,
       sum(status.ordered_qty)::BIGINT AS ordered_qty, sum(status.filled_qty)::BIGINT AS filled_qty,
       sum(status.filled_qty) / sum(status.ordered_qty) AS fill_rate
FROM {{order_fill_status}} status JOIN {{customer_master}} USING (customer_code)
WHERE status.ordered_qty > 0
GROUP BY 1
