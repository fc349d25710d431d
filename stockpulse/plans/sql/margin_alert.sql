-- one shop-wide alert when the margin fell 10 points without 5 percent growth, from day 25
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date, date_trunc('month', max(sale_date))::DATE AS m0 FROM sales_ledger),
per AS (
  SELECT CASE WHEN c.sale_date >= r.m0 THEN 'this' ELSE 'last' END AS period,
         c.total_amount AS rev, c.quantity * p.cost_price AS cost
  FROM clean c JOIN product_catalog p USING (sku) CROSS JOIN ref r
  WHERE c.sale_date BETWEEN (r.m0 - INTERVAL 1 MONTH)::DATE AND r.ref_date
), tot AS (
  SELECT sum(rev) FILTER (WHERE period = 'this')::DECIMAL(20,2) AS revenue_this,
         sum(cost) FILTER (WHERE period = 'this')::DECIMAL(22,2) AS cost_this,
         sum(rev) FILTER (WHERE period = 'last')::DECIMAL(20,2) AS revenue_last,
         sum(cost) FILTER (WHERE period = 'last')::DECIMAL(22,2) AS cost_last
  FROM per
), mm AS (
  SELECT *, 100 * (revenue_this::DOUBLE - cost_this::DOUBLE) / revenue_this::DOUBLE AS margin_this_pct,
            100 * (revenue_last::DOUBLE - cost_last::DOUBLE) / revenue_last::DOUBLE AS margin_last_pct,
            100 * (revenue_this::DOUBLE - revenue_last::DOUBLE) / revenue_last::DOUBLE AS growth_pct
  FROM tot WHERE revenue_this > 0 AND revenue_last > 0
)

SELECT 'MARGIN_EROSION' AS alert_type,
       CASE WHEN margin_last_pct - margin_this_pct >= 15 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       NULL::VARCHAR AS sku, margin_this_pct, margin_last_pct, margin_last_pct - margin_this_pct AS drop_ppt, growth_pct,
       (margin_last_pct - margin_this_pct) / 100 * revenue_this::DOUBLE AS estimated_impact, 7 AS urgency_days
FROM mm CROSS JOIN ref r
WHERE dayofmonth(r.ref_date) >= 25 AND margin_last_pct - margin_this_pct >= 10 AND growth_pct < 5
