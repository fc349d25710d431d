-- latest stock valued at cost for stocked catalogue skus
WITH latest AS (
  SELECT sku, arg_max(current_stock, snapshot_date) AS current_stock FROM stock_snapshots GROUP BY sku
)
SELECT l.sku, l.current_stock, p.cost_price, (l.current_stock * p.cost_price)::DECIMAL(21,2) AS inv_value
FROM latest l JOIN product_catalog p USING (sku)
