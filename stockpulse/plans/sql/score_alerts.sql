-- every stored alert scored and placed by severity, then impact per urgency day
WITH scored AS (
  SELECT a.*, p.name AS product_name, a.estimated_impact::DOUBLE / greatest(a.urgency_days, 1) AS priority_score,
         CASE a.severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END AS severity_order
  FROM alert_log a LEFT JOIN product_catalog p USING (sku)
)
SELECT row_number() OVER (ORDER BY severity_order, priority_score DESC, created_at DESC, alert_id)::INTEGER AS position,
       alert_id, alert_type, severity, sku, product_name, priority_score, severity_order::INTEGER AS severity_order, created_at
FROM scored
