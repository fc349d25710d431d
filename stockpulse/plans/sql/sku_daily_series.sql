-- dense 91-day unit series of every catalogue sku, ending at the latest sale date
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date FROM sales_ledger),
daily AS (SELECT sku, sale_date, sum(quantity) AS units FROM clean GROUP BY sku, sale_date)
SELECT p.sku, (r.ref_date - 90 + g.i::INTEGER)::DATE AS day, g.i::INTEGER AS t, coalesce(d.units, 0)::BIGINT AS units
FROM product_catalog p CROSS JOIN ref r CROSS JOIN range(91) AS g(i)
LEFT JOIN daily d ON d.sku = p.sku AND d.sale_date = r.ref_date - 90 + g.i::INTEGER
