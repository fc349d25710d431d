-- every combination of free and fixed columns is compared by itself, then checked against all broader ones
WITH ref AS (SELECT max(sale_date) AS d, date_trunc('month', max(sale_date))::DATE AS m FROM sales_ledger),
clean AS (SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1),
sold AS (
  SELECT date_trunc('month', s.sale_date)::DATE AS month, day(s.sale_date) AS dom, s.total_amount AS amount, p.category,
         coalesce(nullif(trim(p.supplier_id), ''), 'UNKNOWN') AS supplier_id,
         coalesce(nullif(lower(trim(s.channel)), ''), 'offline') AS channel
  FROM clean s JOIN product_catalog p ON p.sku = s.sku
), sides AS (
  SELECT month, category, supplier_id, channel, amount AS cur, 0 AS ear FROM sold
  UNION ALL
  SELECT (month + INTERVAL 1 MONTH)::DATE, category, supplier_id, channel, 0, amount FROM sold, ref
  WHERE (month + INTERVAL 1 MONTH)::DATE < ref.m OR ((month + INTERVAL 1 MONTH)::DATE = ref.m AND dom <= day(ref.d))
), shop AS (SELECT month, sum(ear) AS total FROM sides GROUP BY month),
found AS (
  SELECT month, category, supplier_id, channel, sum(cur) AS cur, sum(ear) AS ear
  FROM sides
  GROUP BY GROUPING SETS ((month, category), (month, supplier_id), (month, channel), (month, category, supplier_id),
    (month, category, channel), (month, supplier_id, channel), (month, category, supplier_id, channel))
), falling AS (
  SELECT f.* FROM found f JOIN shop USING (month)
  WHERE ear > 0 AND 10 * (ear - cur) >= 3 * ear AND 200 * (ear - cur) >= total
)
SELECT month, category, supplier_id, channel, cur::DECIMAL(20,2) AS current_revenue,
       ear::DECIMAL(20,2) AS earlier_revenue, (ear - cur)::DECIMAL(20,2) AS "drop"
FROM falling n
WHERE NOT EXISTS (
  SELECT 1 FROM falling b
  WHERE b.month = n.month
    AND (b.category IS NULL OR b.category = n.category) AND (b.supplier_id IS NULL OR b.supplier_id = n.supplier_id)
    AND (b.channel IS NULL OR b.channel = n.channel)
    AND (b.category, b.supplier_id, b.channel) IS DISTINCT FROM (n.category, n.supplier_id, n.channel)
)
