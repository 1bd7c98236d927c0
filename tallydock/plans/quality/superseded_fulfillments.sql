SELECT fulfillment_id, count(*) AS row_count,
       count(DISTINCT (order_ref, account_id, sku, shipped_qty, ship_date, carrier, delivery_confirmed, notes))
           AS version_count,
       max(shipped_qty) FILTER (version_rank = 1) AS kept_qty,
       (sum(shipped_qty) FILTER (version_rank > 1))::BIGINT AS dropped_qty,
       list_where(
           ['account_id', 'carrier', 'delivery_confirmed', 'notes', 'order_ref', 'ship_date', 'shipped_qty', 'sku'],
           [count(DISTINCT [account_id]) > 1, count(DISTINCT [carrier]) > 1, count(DISTINCT [delivery_confirmed]) > 1,
            count(DISTINCT [notes]) > 1, count(DISTINCT [order_ref]) > 1, count(DISTINCT [ship_date]) > 1,
            count(DISTINCT shipped_qty) > 1, count(DISTINCT sku) > 1]) AS conflicting_columns
FROM {{parsed_fulfillment}}
WHERE rows_seen > 1
GROUP BY fulfillment_id
