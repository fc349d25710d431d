-- counts, impact and skus of the priority list
WITH capped AS (
  SELECT * FROM alert_log WHERE alert_type IS DISTINCT FROM 'INVENTORY_DEAD_STOCK'
  UNION ALL
  SELECT * FROM (
    SELECT * FROM alert_log WHERE alert_type = 'INVENTORY_DEAD_STOCK'
    ORDER BY estimated_impact DESC, sku ASC NULLS FIRST, alert_id
    LIMIT (SELECT CASE WHEN count(*) < 200 THEN 20 WHEN count(*) < 2000 THEN 50 ELSE 100 END FROM product_catalog)
  )
), scored AS (
  SELECT a.*, p.name AS product_name, a.estimated_impact::DOUBLE / greatest(a.urgency_days, 1) AS priority_score,
         CASE a.severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END AS severity_order
  FROM capped a LEFT JOIN product_catalog p USING (sku)
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY severity_order, priority_score DESC, created_at DESC, alert_id) AS pos
  FROM scored
), pick AS (
  SELECT * FROM ranked WHERE severity = 'HIGH' OR pos <= 5
)
SELECT count(*)::BIGINT AS alerts, count(*) FILTER (WHERE severity = 'HIGH')::BIGINT AS high,
       count(*) FILTER (WHERE severity = 'MEDIUM')::BIGINT AS medium, count(*) FILTER (WHERE severity = 'LOW')::BIGINT AS low,
       coalesce(sum(estimated_impact), 0)::DECIMAL(22,2) AS total_impact, count(DISTINCT sku)::BIGINT AS skus FROM pick
