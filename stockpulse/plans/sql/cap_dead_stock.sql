-- stored alerts with dead stock capped by catalogue size
WITH capped AS (
  SELECT * FROM alert_log WHERE alert_type IS DISTINCT FROM 'INVENTORY_DEAD_STOCK'
  UNION ALL
  SELECT * FROM (
    SELECT * FROM alert_log WHERE alert_type = 'INVENTORY_DEAD_STOCK'
    ORDER BY estimated_impact DESC, sku ASC NULLS FIRST, alert_id
    LIMIT (SELECT CASE WHEN count(*) < 200 THEN 20 WHEN count(*) < 2000 THEN 50 ELSE 100 END FROM product_catalog)
  )
)
SELECT * FROM capped
