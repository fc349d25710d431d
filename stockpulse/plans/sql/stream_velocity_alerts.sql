-- every SKU and day on a dense grid, each from the rows that had landed when the day ended (UTC)
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), bounds AS (SELECT min(created_at)::DATE AS d0, max(sale_date) AS ref_date FROM sales_ledger),
landed AS (
  SELECT sku, sale_date, created_at::DATE AS landed_on, sum(quantity) AS units FROM clean GROUP BY ALL
), days AS (
  SELECT (b.d0 + 31 + g.i::INTEGER) AS day FROM bounds b CROSS JOIN range(0, 100000) AS g(i)
  WHERE b.d0 + 31 + g.i::INTEGER <= b.ref_date
), grid AS (SELECT p.sku, days.day FROM product_catalog p CROSS JOIN days),
known AS (
  SELECT g.sku, g.day, l.sale_date, sum(l.units) AS units
  FROM grid g JOIN landed l ON l.sku = g.sku AND l.sale_date BETWEEN g.day - 31 AND g.day AND l.landed_on <= g.day
  GROUP BY ALL
), stats AS (
  SELECT sku, day,
         coalesce(sum(units) FILTER (WHERE sale_date = day), 0) AS actual,
         coalesce(sum(units) FILTER (WHERE sale_date < day), 0) AS b,
         coalesce(sum(units * units) FILTER (WHERE sale_date < day), 0) AS q
  FROM known GROUP BY sku, day
), z AS (
  SELECT sku, day, b / 31.0 AS expected, actual,
         CASE WHEN 31 * q - b * b <= 0 THEN 0.0 ELSE (actual - b / 31.0) / sqrt((31 * q - b * b) / 961.0) END AS z
  FROM stats
)
SELECT sku, day, expected::DOUBLE AS expected, actual::BIGINT AS actual, z::DOUBLE AS z,
       CASE WHEN z > 0 THEN 'SPIKE' ELSE 'DROP' END AS anomaly_type
FROM z WHERE abs(z) > 2.5
