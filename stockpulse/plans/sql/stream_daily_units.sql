-- per-sku daily units, revenue and transactions over clean ledger rows
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
)
SELECT sku, sale_date, sum(quantity)::BIGINT AS units, sum(total_amount)::DECIMAL(20,2) AS revenue,
       count(*)::BIGINT AS transactions
FROM clean GROUP BY sku, sale_date
