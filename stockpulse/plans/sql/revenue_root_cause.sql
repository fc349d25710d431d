-- categories behind the pace of the same days last month, with their five most falling products
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date, min(sale_date) AS first_date FROM sales_ledger),
sales AS (
  SELECT p.category, p.sku, p.name, c.total_amount AS amount,
         c.sale_date >= date_trunc('month', ref_date) AS is_current
  FROM clean c JOIN product_catalog p USING (sku) CROSS JOIN ref
  WHERE c.sale_date >= date_trunc('month', ref_date)
     OR (c.sale_date >= date_trunc('month', ref_date) - INTERVAL 1 MONTH AND day(c.sale_date) <= day(ref_date))
), per_sku AS (
  SELECT category, sku, name, coalesce(sum(amount) FILTER (WHERE is_current), 0) AS cur,
         coalesce(sum(amount) FILTER (WHERE NOT is_current), 0) AS expd
  FROM sales GROUP BY ALL
), per_category AS (
  SELECT category, sum(cur)::DECIMAL(20,2) AS current_revenue, sum(expd)::DECIMAL(20,2) AS expected_revenue,
         (sum(expd) - sum(cur))::DECIMAL(20,2) AS gap,
         coalesce((list(name || ' (' || sku || ')' ORDER BY expd - cur DESC, sku) FILTER (WHERE expd > cur))[1:5], []) AS dropping
  FROM per_sku GROUP BY category
)
SELECT (row_number() OVER (ORDER BY gap DESC, category))::INTEGER AS position, category, current_revenue, expected_revenue,
       gap, CASE WHEN expected_revenue > 0 THEN 100 * gap::DOUBLE / expected_revenue::DOUBLE END AS gap_pct,
       dropping AS dropping_products
FROM per_category
