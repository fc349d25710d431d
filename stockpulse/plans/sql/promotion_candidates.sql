-- top three skus by revenue this month in each weakest category
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date, date_trunc('month', max(sale_date))::DATE AS m0 FROM sales_ledger),
mtd AS (SELECT c.* FROM clean c, ref r WHERE c.sale_date BETWEEN r.m0 AND r.ref_date),
sku_rev AS (SELECT sku, sum(total_amount)::DECIMAL(20,2) AS revenue FROM mtd GROUP BY sku),
cat_rev AS (
  SELECT p.category, sum(s.revenue)::DECIMAL(20,2) AS revenue FROM sku_rev s JOIN product_catalog p USING (sku)
  GROUP BY p.category
), weak AS (
  SELECT row_number() OVER (ORDER BY revenue, category)::INTEGER AS rank, category, revenue
  FROM cat_rev ORDER BY revenue, category LIMIT 3
), promo AS (
  SELECT category, rank::INTEGER AS rank, sku, revenue FROM (
    SELECT p.category, s.sku, s.revenue,
           row_number() OVER (PARTITION BY p.category ORDER BY s.revenue DESC, s.sku) AS rank
    FROM sku_rev s JOIN product_catalog p USING (sku) WHERE p.category IN (SELECT category FROM weak)
  ) WHERE rank <= 3
), slow AS (
  SELECT row_number() OVER (ORDER BY revenue, sku)::INTEGER AS rank, sku, revenue
  FROM sku_rev ORDER BY revenue, sku LIMIT 5
), days AS (
  SELECT r.ref_date, dayofmonth(r.ref_date) AS day, dayofmonth(last_day(r.ref_date)) AS dim,
         (SELECT coalesce(sum(total_amount), 0) FROM mtd) AS actual,
         (SELECT coalesce(sum(total_amount), 0) FROM mtd
           WHERE sale_date >= r.ref_date - (least(30, dayofmonth(r.ref_date)) - 1)::INTEGER) / least(30, dayofmonth(r.ref_date)) AS tail_mean
  FROM ref r
), proj AS (
  SELECT ref_date, day, dim, actual, actual::DOUBLE + (dim - day) * greatest(tail_mean::DOUBLE, 0) AS projected FROM days
)

SELECT category, rank, sku, revenue FROM promo
