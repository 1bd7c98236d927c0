SELECT fulfillment_id, raw_order_ref, order_id, current_match_type
FROM (
    SELECT fulfillment_id, survivor.order_ref AS raw_order_ref, canonical_sku, match_type AS current_match_type,
           try_cast(regexp_extract(survivor.order_ref, '\d+') AS BIGINT) AS order_id
    FROM {{parsed_fulfillment}} survivor JOIN {{linked_shipments}} USING (fulfillment_id)
    WHERE version_rank = 1 AND parsed_ref IS NULL
) SEMI JOIN {{stg_orders}} USING (order_id, canonical_sku)
