SELECT row_id, violation[1] AS column_name, export_date, violation[2] AS rule_name, violation[3] AS bad_value
FROM (SELECT row_id, export_date, unnest(violations) AS violation FROM {{checked_fulfillment_export}})
