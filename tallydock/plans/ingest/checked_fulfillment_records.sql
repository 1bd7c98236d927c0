-- Text shipment records from `fulfillment_records`, typed as `typed` and with each column's broken rule.
WITH stripped AS (
    SELECT *, nullif(regexp_replace(COLUMNS('^(fulfillment_id|sku|shipped_qty|carrier|delivery_confirmed)$'),
                                    '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS "clean_\1"
    FROM fulfillment_records
)
SELECT *, try_cast(regexp_extract(clean_shipped_qty, '^[+-]?\d+$') AS BIGINT) AS qty,
       {fulfillment_id: clean_fulfillment_id, order_ref: nullif(order_ref, ''), account_id: nullif(account_id, ''),
        sku: clean_sku, shipped_qty: qty, ship_date: nullif(ship_date, ''), carrier: clean_carrier,
        delivery_confirmed: CASE WHEN lower(clean_delivery_confirmed) IN ('true', '1', 'yes') THEN true
                                 WHEN lower(clean_delivery_confirmed) IN ('false', '0', 'no') THEN false END,
        notes: nullif(notes, '')} AS typed,
       list_filter([
           ['fulfillment_id', CASE WHEN clean_fulfillment_id IS NULL THEN 'required'
                                   WHEN NOT regexp_full_match(clean_fulfillment_id, 'F-\d{4,}') THEN 'pattern' END,
            fulfillment_id],
           ['sku', if(clean_sku IS NULL, 'required', NULL), sku],
           ['shipped_qty', CASE WHEN qty IS NULL THEN 'integer' WHEN qty < 1 THEN 'positive' END, shipped_qty],
           ['ship_date', if(ifnull(ship_date, '') = '', 'required', NULL), ship_date],
           ['carrier', if(clean_carrier NOT IN ('FedEx', 'UPS'), 'domain', NULL), carrier]
       ], lambda finding: finding[2] IS NOT NULL) AS violations
FROM stripped
