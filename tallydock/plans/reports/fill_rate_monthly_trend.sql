WITH monthly AS (
    SELECT canonical_sku, date_trunc('month', order_date)::DATE AS order_month,
           sum(ordered_qty)::BIGINT AS ordered_qty, sum(filled_qty)::BIGINT AS filled_qty,
           sum(filled_qty) / sum(ordered_qty) AS fill_rate
    FROM {{order_fill_status}} WHERE ordered_qty > 0 AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT this.*,
       max(other.fill_rate) FILTER (other.order_month = this.order_month - INTERVAL 1 MONTH) AS previous_fill_rate,
       sum(other.filled_qty) / sum(other.ordered_qty) AS trailing_fill_rate
FROM monthly this JOIN monthly other ON other.canonical_sku = this.canonical_sku
WHERE other.order_month BETWEEN this.order_month - INTERVAL 2 MONTH AND this.order_month
GROUP BY ALL
