-- every 91-point sku series uses the weekly-level plus trend fit
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date FROM sales_ledger),
daily AS (SELECT sku, sale_date, sum(quantity) AS units FROM clean GROUP BY sku, sale_date),
series AS (
  SELECT p.sku, g.i AS t, g.i % 7 AS w, coalesce(d.units, 0)::DOUBLE AS y
  FROM product_catalog p CROSS JOIN ref r CROSS JOIN range(91) AS g(i)
  LEFT JOIN daily d ON d.sku = p.sku AND d.sale_date = r.ref_date - 90 + g.i::INTEGER
), cls AS (
  SELECT sku, w, avg(y) AS ybar, avg(t) AS tbar FROM series GROUP BY sku, w
), slope AS (
  SELECT s.sku, sum((s.t - c.tbar) * (s.y - c.ybar)) / sum((s.t - c.tbar) * (s.t - c.tbar)) AS b
  FROM series s JOIN cls c USING (sku, w) GROUP BY s.sku
), lev AS (
  SELECT c.sku, c.w, c.ybar - sl.b * c.tbar AS a FROM cls c JOIN slope sl USING (sku)
), sse AS (
  SELECT s.sku, sum(power(s.y - l.a - sl.b * s.t, 2)) AS sse
  FROM series s JOIN lev l USING (sku, w) JOIN slope sl USING (sku) GROUP BY s.sku
), raw AS (
  SELECT sl.sku, g.step, l.a + sl.b * (90 + g.step::INTEGER) AS raw, 1.2816 * sqrt(greatest(e.sse, 0) / 83) AS half
  FROM slope sl JOIN sse e USING (sku) CROSS JOIN range(1, 31) AS g(step)
  JOIN lev l ON l.sku = sl.sku AND l.w = (90 + g.step::INTEGER) % 7
)
SELECT raw.sku, raw.step::INTEGER AS step, (r.ref_date + raw.step::INTEGER)::DATE AS forecast_date,
       greatest(raw.raw, 0)::DOUBLE AS yhat, greatest(raw.raw - raw.half, 0)::DOUBLE AS lower,
       greatest(raw.raw + raw.half, 0)::DOUBLE AS upper, 'seasonal' AS model
FROM raw CROSS JOIN ref r
