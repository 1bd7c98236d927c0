WITH ordered AS (
    SELECT canonical_sku, list_sort(list(DISTINCT product_code)) AS codes, count(*) AS n FROM {{stg_orders}} GROUP BY 1
),
shipped AS (
    SELECT canonical_sku, list_sort(list(DISTINCT raw_sku)) AS codes, count(*) AS n FROM {{stg_fulfillment}} GROUP BY 1
),
described AS (
    SELECT canonical_sku, product_description AS description FROM {{stg_orders}}
    WHERE product_description IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY canonical_sku ORDER BY count(*) DESC, product_description) = 1
)
SELECT canonical_sku, ifnull(ordered.codes, []) AS product_codes, ifnull(shipped.codes, []) AS warehouse_skus,
       ifnull(ordered.n, 0) AS order_rows, ifnull(shipped.n, 0) AS shipments,
       CASE WHEN ordered.n IS NULL THEN 'warehouse_only' WHEN shipped.n IS NULL THEN 'orders_only' ELSE 'both' END
           AS presence,
       description
FROM ordered FULL JOIN shipped USING (canonical_sku) LEFT JOIN described USING (canonical_sku)
