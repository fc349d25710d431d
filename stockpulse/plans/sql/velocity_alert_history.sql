-- the velocity rule evaluated on a dense (sku, day) grid over all history
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), bounds AS (SELECT min(sale_date) AS d0, max(sale_date) AS ref_date FROM sales_ledger),
daily AS (SELECT sku, sale_date, sum(quantity) AS units FROM clean GROUP BY sku, sale_date),
days AS (
  SELECT (b.d0 + 31 + g.i::INTEGER) AS day FROM bounds b CROSS JOIN range(0, 100000) AS g(i)
  WHERE b.d0 + 31 + g.i::INTEGER <= b.ref_date
), grid AS (SELECT p.sku, days.day FROM product_catalog p CROSS JOIN days),
stats AS (
  SELECT g.sku, g.day,
         coalesce(sum(d.units) FILTER (WHERE d.sale_date = g.day), 0) AS actual,
         coalesce(sum(d.units) FILTER (WHERE d.sale_date < g.day), 0) AS b,
         coalesce(sum(d.units * d.units) FILTER (WHERE d.sale_date < g.day), 0) AS q
  FROM grid g LEFT JOIN daily d ON d.sku = g.sku AND d.sale_date BETWEEN g.day - 31 AND g.day
  GROUP BY g.sku, g.day
), z AS (
  SELECT sku, day, b / 31.0 AS expected, actual,
         CASE WHEN 31 * q - b * b <= 0 THEN 0.0 ELSE (actual - b / 31.0) / sqrt((31 * q - b * b) / 961.0) END AS z
  FROM stats
)
SELECT sku, day, expected::DOUBLE AS expected, actual::BIGINT AS actual, z::DOUBLE AS z,
       CASE WHEN z > 0 THEN 'SPIKE' ELSE 'DROP' END AS anomaly_type
FROM z WHERE abs(z) > 2.5
