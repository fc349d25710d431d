-- row counts of the stored shop data
SELECT (SELECT count(*) FROM product_catalog)::BIGINT AS products,
       (SELECT count(*) FROM stock_snapshots)::BIGINT AS inventory_snapshots,
       (SELECT count(DISTINCT transaction_id) FROM sales_ledger)::BIGINT AS sales
