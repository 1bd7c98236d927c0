-- Every raw shipment row with its parsed values and its rank among the rows of its id.
SELECT *,
       CASE WHEN regexp_full_match(order_ref, '[[:space:]]*[+-]?\d+[[:space:]]*')
            THEN try_cast(regexp_extract(order_ref, '[+-]?\d+') AS BIGINT) END AS parsed_ref,
       CASE WHEN regexp_full_match(ship_date, '\d{4}-\d{1,2}-\d{1,2}') AND ship_date NOT LIKE '0000%'
            THEN try_strptime(ship_date, '%Y-%m-%d')::DATE END AS parsed_date,
       upper(regexp_replace(translate(sku, '-', ''), '^ +| +$', '', 'g')) AS parsed_sku,
       count(*) OVER same_id AS rows_seen,
       row_number() OVER (
           same_id ORDER BY ship_date DESC, shipped_qty DESC, order_ref DESC NULLS LAST,
                            account_id DESC NULLS LAST, sku DESC, carrier DESC NULLS LAST,
                            delivery_confirmed DESC NULLS LAST, notes DESC NULLS LAST
       ) AS version_rank
FROM raw_fulfillment
WINDOW same_id AS (PARTITION BY fulfillment_id)
