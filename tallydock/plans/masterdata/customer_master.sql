WITH tidied AS (
    SELECT customer_code, region,
           nullif(trim(regexp_replace(customer_name, '[\t-\r\x85\pZ]+', ' ', 'g')), '') AS name,
           if(region IN ('SOUTH', 'NORTHEAST', 'MIDWEST', 'WEST', 'SOUTHEAST'), region, NULL) AS home
    FROM raw_orders
),
voted AS (
    SELECT *, count(name) OVER (PARTITION BY customer_code, name) AS name_votes,
           count(home) OVER (PARTITION BY customer_code, home) AS home_votes
    FROM tidied
)
SELECT customer_code, first(name ORDER BY name_votes DESC, name) AS customer_name,
       count(DISTINCT name) AS name_variants,
       ifnull(first(home ORDER BY home_votes DESC, home), 'UNKNOWN') AS home_region,
       count(*) AS order_rows, count(*) - count(region) AS rows_without_region
FROM voted
GROUP BY customer_code
