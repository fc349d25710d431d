-- each transaction once: re-delivered copies are exact, keep any one
SELECT transaction_id, sku, quantity, unit_price, total_amount, sale_date, channel, created_at
FROM sales_ledger
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
