SELECT fulfillment_id, canonical_sku, shipped_qty, median_qty, sku_shipments
FROM {{stg_fulfillment}}
JOIN (SELECT canonical_sku, count(*) AS sku_shipments,
             list(shipped_qty ORDER BY shipped_qty)[(count(*) + 1) // 2] AS median_qty
      FROM {{stg_fulfillment}} GROUP BY 1) USING (canonical_sku)
WHERE sku_shipments >= 5 AND median_qty > 0 AND shipped_qty > 20 * median_qty::HUGEINT
