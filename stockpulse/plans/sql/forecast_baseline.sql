-- flat 30-day forecast at the mean of the last 30 days of the dense series
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date FROM sales_ledger),
recent AS (
  SELECT c.sku, sum(c.quantity) AS s FROM clean c, ref r
  WHERE c.sale_date BETWEEN r.ref_date - 29 AND r.ref_date GROUP BY c.sku
), m AS (
  SELECT p.sku, coalesce(recent.s, 0) / 30.0 AS m FROM product_catalog p LEFT JOIN recent USING (sku)
)
SELECT m.sku, g.step::INTEGER AS step, (r.ref_date + g.step::INTEGER)::DATE AS forecast_date,
       greatest(m.m, 0)::DOUBLE AS yhat, greatest(0.85 * m.m, 0)::DOUBLE AS lower,
       greatest(1.15 * m.m, 0)::DOUBLE AS upper
FROM m CROSS JOIN ref r CROSS JOIN range(1, 31) AS g(step)
