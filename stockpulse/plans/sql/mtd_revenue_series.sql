-- shop revenue per day of the month to date, zero-filled
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), ref AS (SELECT max(sale_date) AS ref_date FROM sales_ledger),
daily AS (SELECT sale_date, sum(total_amount) AS revenue FROM clean GROUP BY sale_date)
SELECT (date_trunc('month', r.ref_date)::DATE + g.i::INTEGER)::DATE AS day, g.i::INTEGER AS t,
       coalesce(d.revenue, 0)::DECIMAL(20,2) AS revenue
FROM ref r CROSS JOIN range(31) AS g(i)
LEFT JOIN daily d ON d.sale_date = date_trunc('month', r.ref_date)::DATE + g.i::INTEGER
WHERE date_trunc('month', r.ref_date)::DATE + g.i::INTEGER <= r.ref_date
