-- baseline band coverage and error over twelve weekly origins, on dense daily units
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date FROM sales_ledger),
daily AS (SELECT sku, sale_date, sum(quantity) AS units FROM clean GROUP BY sku, sale_date),
origins AS (SELECT (r.ref_date - 30 - 7 * g.j::INTEGER) AS o FROM ref r CROSS JOIN range(12) AS g(j)),
means AS (
  SELECT p.sku, o.o, coalesce(sum(d.units), 0) / 30.0 AS m
  FROM product_catalog p CROSS JOIN origins o
  LEFT JOIN daily d ON d.sku = p.sku AND d.sale_date BETWEEN o.o - 29 AND o.o
  GROUP BY p.sku, o.o
), evald AS (
  SELECT m.sku, m.o, m.m, coalesce(d.units, 0) AS actual
  FROM means m CROSS JOIN range(1, 31) AS g(k)
  LEFT JOIN daily d ON d.sku = m.sku AND d.sale_date = m.o + g.k::INTEGER
)
SELECT sku, count(*)::INTEGER AS days,
       count(*) FILTER (WHERE actual BETWEEN 0.85 * m AND 1.15 * m)::INTEGER AS covered,
       (count(*) FILTER (WHERE actual BETWEEN 0.85 * m AND 1.15 * m) / 360.0)::DOUBLE AS coverage,
       (sum(abs(actual - m)) / 360.0)::DOUBLE AS mae
FROM evald GROUP BY sku
