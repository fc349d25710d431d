-- days since each catalogue sku last sold
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date FROM sales_ledger),
daily AS (SELECT sku, sale_date, sum(quantity) AS units FROM clean GROUP BY sku, sale_date),
series AS (
  SELECT p.sku, g.i AS t, coalesce(d.units, 0)::BIGINT AS y
  FROM product_catalog p CROSS JOIN ref r CROSS JOIN range(91) AS g(i)
  LEFT JOIN daily d ON d.sku = p.sku AND d.sale_date = r.ref_date - 90 + g.i::INTEGER
), latest AS (
  SELECT sku, arg_max(current_stock, snapshot_date) AS current_stock, max(snapshot_date) AS snapshot_date
  FROM stock_snapshots GROUP BY sku
), demand AS (
  SELECT sku, sum(y) FILTER (WHERE t >= 61)::BIGINT AS s FROM series GROUP BY sku
), stockout AS (
  SELECT l.sku, l.current_stock, l.snapshot_date, d.s AS demand30,
         CASE WHEN l.current_stock = 0 THEN 1
              ELSE coalesce(min(g.k) FILTER (WHERE g.k * d.s >= 30 * l.current_stock), 999) END AS days
  FROM latest l JOIN demand d USING (sku) CROSS JOIN range(1, 31) AS g(k)
  GROUP BY l.sku, l.current_stock, l.snapshot_date, d.s
), velocity AS (
  SELECT sku, avg(y) FILTER (WHERE t BETWEEN 59 AND 89) AS expected,
         stddev_pop(y) FILTER (WHERE t BETWEEN 59 AND 89) AS sd,
         max(y) FILTER (WHERE t = 90) AS actual
  FROM series GROUP BY sku
), idle AS (
  SELECT p.sku, max(c.sale_date) AS last_sale_date,
         coalesce(min(r.ref_date - c.sale_date), 999) AS idle_days
  FROM product_catalog p CROSS JOIN ref r LEFT JOIN clean c ON c.sku = p.sku AND c.sale_date <= r.ref_date
  GROUP BY p.sku
), position AS (
  SELECT s.sku, s.current_stock, s.snapshot_date, p.cost_price,
         CASE WHEN coalesce(p.supplier_lead_time_days, 0) = 0 THEN 7 ELSE p.supplier_lead_time_days END AS lead,
         (s.current_stock * p.cost_price)::DECIMAL(21,2) AS inv_value, s.demand30, s.days,
         CASE WHEN s.days <= 7 THEN 'HIGH' WHEN s.days <= 14 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
         greatest(0, ceil((6 * s.demand30 - 5 * s.current_stock) / 5.0))::BIGINT AS qty,
         i.idle_days, v.expected, v.actual,
         CASE WHEN v.sd = 0 THEN 0 ELSE (v.actual - v.expected) / v.sd END AS z
  FROM stockout s JOIN product_catalog p USING (sku) JOIN velocity v USING (sku) JOIN idle i USING (sku)
)
SELECT sku, last_sale_date, idle_days::INTEGER AS idle_days FROM idle
