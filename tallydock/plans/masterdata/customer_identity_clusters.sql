WITH RECURSIVE ties AS (FROM {{account_evidence}} WHERE tied_orders >= 2),
reach(customer_code, reached) AS (
    SELECT customer_code, customer_code FROM raw_orders
    UNION
    SELECT reach.customer_code, there.customer_code
    FROM reach JOIN ties here ON here.customer_code = reached JOIN ties there ON there.account_id = here.account_id
)
SELECT reach.customer_code, min(reached) AS cluster_id, count(DISTINCT reached) AS customer_count,
       count(DISTINCT account_id) AS account_count
FROM reach LEFT JOIN ties ON ties.customer_code = reached
GROUP BY 1
