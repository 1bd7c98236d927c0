SELECT carrier, date_trunc('month', ship_date)::DATE AS ship_month, count(*) AS shipments,
       sum(shipped_qty)::BIGINT AS shipped_qty, count(*) FILTER (delivery_confirmed) AS confirmed,
       count(*) FILTER (NOT delivery_confirmed) AS not_confirmed, shipments - confirmed - not_confirmed AS no_answer,
       confirmed / shipments AS confirmation_rate, count(*) FILTER (_is_duplicate) AS repeated_shipments
FROM {{stg_fulfillment}}
GROUP BY 1, 2
