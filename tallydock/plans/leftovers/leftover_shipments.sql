FROM {{linked_shipments}} WHERE match_type = 'unmatched_fulfillment' AND order_ref IS NULL
