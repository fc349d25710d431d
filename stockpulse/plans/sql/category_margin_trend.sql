-- margin of every category and month at current cost, and its part in the shop's margin drop
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date, min(sale_date) AS first_date FROM sales_ledger),
months AS (
  SELECT unnest(generate_series(date_trunc('month', first_date), date_trunc('month', ref_date), INTERVAL 1 MONTH))::DATE AS month
  FROM ref
), totals AS (
  SELECT k.category, m.month, coalesce(sum(c.total_amount), 0)::DECIMAL(20,2) AS revenue,
         coalesce(sum(c.quantity * p.cost_price), 0)::DECIMAL(22,2) AS cost
  FROM (SELECT DISTINCT category FROM product_catalog) k CROSS JOIN months m
  JOIN product_catalog p ON p.category = k.category
  LEFT JOIN clean c ON c.sku = p.sku AND date_trunc('month', c.sale_date) = m.month
  GROUP BY k.category, m.month
), shop AS (SELECT month, sum(revenue) AS total FROM totals GROUP BY month),
t AS (
  SELECT totals.*, total,
         CASE WHEN revenue > 0 THEN 100 * (revenue::DOUBLE - cost::DOUBLE) / revenue::DOUBLE END AS margin_pct
  FROM totals JOIN shop USING (month)
)
SELECT t.category, t.month, t.revenue, t.cost, t.margin_pct, b.margin_pct - t.margin_pct AS drop_ppt,
       CASE WHEN b.total > 0 AND t.total > 0 THEN 100 * (b.revenue::DOUBLE - b.cost::DOUBLE) / b.total::DOUBLE
            - 100 * (t.revenue::DOUBLE - t.cost::DOUBLE) / t.total::DOUBLE END AS contribution_ppt
FROM t LEFT JOIN t b ON b.category = t.category AND b.month = t.month - INTERVAL 1 MONTH
