-- trend label from the first and last step of the fitted 30-day forecast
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
), ends AS (
  SELECT sl.sku,
         greatest(round(max(CASE WHEN c.w = 91 % 7 THEN c.ybar + sl.b * (91 - c.tbar) END), 9), 0) AS first_yhat,
         greatest(round(max(CASE WHEN c.w = 120 % 7 THEN c.ybar + sl.b * (120 - c.tbar) END), 9), 0) AS last_yhat
  FROM slope sl JOIN cls c USING (sku) GROUP BY sl.sku
)
SELECT sku,
       CASE WHEN last_yhat > 1.05 * first_yhat + 1e-9 THEN 'INCREASING'
            WHEN last_yhat < 0.95 * first_yhat - 1e-9 THEN 'DECREASING' ELSE 'STABLE' END AS trend_direction,
       first_yhat::DOUBLE AS first_yhat, last_yhat::DOUBLE AS last_yhat
FROM ends
