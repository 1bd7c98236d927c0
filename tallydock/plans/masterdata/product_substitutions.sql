-- Two different codes are one edit apart if what they share at both ends covers all but one character.
WITH pairs AS (
    SELECT a, canonical_sku AS b, greatest(length(a), length(b)) - 1 AS shared,
           count(*) AS shipments, sum(shipped_qty)::BIGINT AS shipped_qty
    FROM {{stg_fulfillment}} JOIN (
        SELECT order_id, min(canonical_sku) AS a FROM {{stg_orders}} GROUP BY 1 HAVING count(DISTINCT canonical_sku) = 1
    ) ON order_ref = order_id AND canonical_sku != a
    GROUP BY 1, 2
)
SELECT a AS ordered_sku, b AS shipped_sku,
       CASE WHEN b IN (SELECT canonical_sku FROM {{stg_orders}}) THEN 'substitute'
            WHEN abs(length(a) - length(b)) <= 1 AND list_bool_or(
                [left(a, n) = left(b, n) AND right(a, shared - n) = right(b, shared - n) FOR n IN range(shared + 1)]
            ) THEN 'typo'
            ELSE 'unknown' END AS kind,
       shipments, shipped_qty
FROM pairs
