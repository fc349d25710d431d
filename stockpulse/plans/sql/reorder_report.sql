-- stock, stored 30-day demand after the analysis date and order quantity of every catalogue sku
WITH ref AS (SELECT max(sale_date) AS ref_date FROM sales_ledger),
latest AS (SELECT sku, arg_max(current_stock, snapshot_date) AS current_stock FROM stock_snapshots GROUP BY sku),
demand AS (
  SELECT f.sku, sum(f.predicted_sales) AS d FROM stored_forecasts f, ref r
  WHERE f.forecast_date BETWEEN r.ref_date + 1 AND r.ref_date + 30 GROUP BY f.sku
)
SELECT p.sku, coalesce(l.current_stock, 0)::INTEGER AS current_stock, coalesce(d.d, 0)::DECIMAL(22,2) AS demand_30,
       greatest(0, ceil(1.2 * coalesce(d.d, 0) - coalesce(l.current_stock, 0)))::BIGINT AS recommended_qty,
       (CASE WHEN coalesce(p.supplier_lead_time_days, 0) = 0 THEN 7 ELSE p.supplier_lead_time_days END)::INTEGER AS lead_time_days
FROM product_catalog p LEFT JOIN latest l USING (sku) LEFT JOIN demand d USING (sku)
ORDER BY p.sku
