-- Two different codes are one edit apart if what they share at both ends covers all but one character.
WITH ordered AS (SELECT canonical_sku AS b, count(*) AS order_rows FROM {{stg_orders}} GROUP BY 1),
strays AS (
    SELECT canonical_sku AS a, count(*) AS shipments FROM {{stg_fulfillment}}
    WHERE canonical_sku NOT IN (SELECT b FROM ordered) GROUP BY 1
)
SELECT a AS unknown_sku, b AS suggested_sku, shipments, order_rows
FROM (SELECT *, greatest(length(a), length(b)) - 1 AS shared
      FROM strays JOIN ordered ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4)
WHERE list_bool_or([left(a, n) = left(b, n) AND right(a, shared - n) = right(b, shared - n) FOR n IN range(shared + 1)])
