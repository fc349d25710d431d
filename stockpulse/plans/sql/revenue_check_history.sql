-- what the day-10 and day-20 checks of every finished month would have projected
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date, min(sale_date) AS first_date FROM sales_ledger),
months AS (
  SELECT unnest(generate_series(date_trunc('month', first_date), date_trunc('month', ref_date), INTERVAL 1 MONTH))::DATE AS month
  FROM ref
), checks AS (
  SELECT month, d AS check_day, last_day(month) AS month_end, month + d - 1 AS check_date
  FROM months CROSS JOIN (VALUES (10), (20)) v(d) CROSS JOIN ref WHERE last_day(month) <= ref_date
), seen AS (
  SELECT k.month, k.check_day, day(k.month_end) - k.check_day AS rest,
         coalesce(sum(c.total_amount) FILTER (WHERE c.sale_date <= k.check_date AND c.created_at::DATE <= k.check_date), 0)
           ::DECIMAL(20,2) AS known,
         coalesce(sum(c.total_amount), 0)::DECIMAL(20,2) AS month_revenue
  FROM checks k LEFT JOIN clean c ON c.sale_date BETWEEN k.month AND k.month_end
  GROUP BY ALL
), p AS (SELECT *, known::DOUBLE + rest * greatest(0, known::DOUBLE / check_day) AS projected FROM seen),
g AS (SELECT *, CASE WHEN projected < 1500000 THEN 100 * (1500000 - projected) / 1500000 ELSE 0 END AS gap_pct FROM p)
SELECT month, check_day::INTEGER AS check_day, known AS known_revenue, projected, gap_pct,
       CASE WHEN gap_pct >= 30 THEN 'HIGH' WHEN gap_pct >= 20 THEN 'MEDIUM' END AS severity, month_revenue,
       CASE WHEN month_revenue > 0 THEN 100 * (projected - month_revenue::DOUBLE) / month_revenue::DOUBLE END AS error_pct
FROM g
