-- each sku's newest-dated snapshot, whatever the arrival order
SELECT sku, arg_max(current_stock, snapshot_date) AS current_stock, max(snapshot_date) AS snapshot_date
FROM stock_snapshots GROUP BY sku
