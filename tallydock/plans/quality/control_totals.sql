WITH links AS {{order_match_map}},
entries(feed, outcome, qty) AS (
    SELECT 'orders', match_type, ordered_qty
    FROM raw_orders JOIN (SELECT DISTINCT order_id, match_type FROM links) USING (order_id)
    UNION ALL
    SELECT 'fulfillment', if(version_rank = 1, match_type, 'superseded'), shipped_qty
    FROM {{parsed_fulfillment}} JOIN (SELECT DISTINCT fulfillment_id, match_type FROM links) USING (fulfillment_id)
    UNION ALL SELECT 'orders', unnest(['direct', 'inferred', 'unmatched_order']), NULL
    UNION ALL SELECT 'fulfillment', unnest(['direct', 'inferred', 'unmatched_fulfillment', 'superseded']), NULL
)
SELECT feed, outcome, count(qty) AS row_count, ifnull(sum(qty), 0)::BIGINT AS total_qty FROM entries GROUP BY 1, 2
