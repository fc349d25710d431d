-- header and data lines of the three canonical CSV files
WITH clean AS (
  SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
), p AS (SELECT CAST(sku AS VARCHAR) AS sku, CAST(name AS VARCHAR) AS name, CAST(category AS VARCHAR) AS category, CAST(supplier_id AS VARCHAR) AS supplier_id, CAST(cost_price AS VARCHAR) AS cost_price, CAST(selling_price AS VARCHAR) AS selling_price, CAST(supplier_lead_time_days AS VARCHAR) AS supplier_lead_time_days FROM product_catalog),
s AS (SELECT CAST(sku AS VARCHAR) AS sku, CAST(current_stock AS VARCHAR) AS current_stock, CAST(snapshot_date AS VARCHAR) AS snapshot_date FROM stock_snapshots),
l AS (SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(sku AS VARCHAR) AS sku, CAST(quantity AS VARCHAR) AS quantity, CAST(unit_price AS VARCHAR) AS unit_price, CAST(total_amount AS VARCHAR) AS total_amount, CAST(sale_date AS VARCHAR) AS sale_date, CAST(channel AS VARCHAR) AS channel FROM clean)
SELECT 'products' AS file, true AS is_header, 'sku,name,category,supplier_id,cost_price,selling_price,supplier_lead_time_days' AS line
UNION ALL SELECT 'inventory', true, 'sku,current_stock,snapshot_date'
UNION ALL SELECT 'sales', true, 'transaction_id,sku,quantity,unit_price,total_amount,sale_date,channel'
UNION ALL SELECT 'products', false, (CASE WHEN regexp_matches(coalesce(sku, ''), '[,"\r\n]') THEN '"' || replace(sku, '"', '""') || '"' ELSE coalesce(sku, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(name, ''), '[,"\r\n]') THEN '"' || replace(name, '"', '""') || '"' ELSE coalesce(name, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(category, ''), '[,"\r\n]') THEN '"' || replace(category, '"', '""') || '"' ELSE coalesce(category, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(supplier_id, ''), '[,"\r\n]') THEN '"' || replace(supplier_id, '"', '""') || '"' ELSE coalesce(supplier_id, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(cost_price, ''), '[,"\r\n]') THEN '"' || replace(cost_price, '"', '""') || '"' ELSE coalesce(cost_price, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(selling_price, ''), '[,"\r\n]') THEN '"' || replace(selling_price, '"', '""') || '"' ELSE coalesce(selling_price, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(supplier_lead_time_days, ''), '[,"\r\n]') THEN '"' || replace(supplier_lead_time_days, '"', '""') || '"' ELSE coalesce(supplier_lead_time_days, '') END) FROM p
UNION ALL SELECT 'inventory', false, (CASE WHEN regexp_matches(coalesce(sku, ''), '[,"\r\n]') THEN '"' || replace(sku, '"', '""') || '"' ELSE coalesce(sku, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(current_stock, ''), '[,"\r\n]') THEN '"' || replace(current_stock, '"', '""') || '"' ELSE coalesce(current_stock, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(snapshot_date, ''), '[,"\r\n]') THEN '"' || replace(snapshot_date, '"', '""') || '"' ELSE coalesce(snapshot_date, '') END) FROM s
UNION ALL SELECT 'sales', false, (CASE WHEN regexp_matches(coalesce(transaction_id, ''), '[,"\r\n]') THEN '"' || replace(transaction_id, '"', '""') || '"' ELSE coalesce(transaction_id, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(sku, ''), '[,"\r\n]') THEN '"' || replace(sku, '"', '""') || '"' ELSE coalesce(sku, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(quantity, ''), '[,"\r\n]') THEN '"' || replace(quantity, '"', '""') || '"' ELSE coalesce(quantity, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(unit_price, ''), '[,"\r\n]') THEN '"' || replace(unit_price, '"', '""') || '"' ELSE coalesce(unit_price, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(total_amount, ''), '[,"\r\n]') THEN '"' || replace(total_amount, '"', '""') || '"' ELSE coalesce(total_amount, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(sale_date, ''), '[,"\r\n]') THEN '"' || replace(sale_date, '"', '""') || '"' ELSE coalesce(sale_date, '') END) || ',' || (CASE WHEN regexp_matches(coalesce(channel, ''), '[,"\r\n]') THEN '"' || replace(channel, '"', '""') || '"' ELSE coalesce(channel, '') END) FROM l
