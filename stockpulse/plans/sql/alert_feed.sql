-- capped alerts with product names, newest first
WITH capped AS (
  SELECT * FROM alert_log WHERE alert_type IS DISTINCT FROM 'INVENTORY_DEAD_STOCK'
  UNION ALL
  SELECT * FROM (
    SELECT * FROM alert_log WHERE alert_type = 'INVENTORY_DEAD_STOCK'
    ORDER BY estimated_impact DESC, sku ASC NULLS FIRST, alert_id
    LIMIT (SELECT CASE WHEN count(*) < 200 THEN 20 WHEN count(*) < 2000 THEN 50 ELSE 100 END FROM product_catalog)
  )
)
SELECT row_number() OVER (ORDER BY a.created_at DESC, a.alert_id)::INTEGER AS position, a.alert_id, a.alert_type,
       a.severity, a.sku, p.name AS product_name, a.estimated_impact, a.urgency_days, a.status, a.created_at
FROM capped a LEFT JOIN product_catalog p USING (sku)
