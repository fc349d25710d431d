-- placeholder products for skus first seen in valid stock or sales rows
WITH products AS (
  SELECT r.upload_id, r.row_no, f.uploaded_at, regexp_replace(r.sku, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS sku, regexp_replace(r.name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS name, regexp_replace(r.category, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS category,
         regexp_replace(r.supplier_id, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS supplier_id, regexp_replace(r.cost_price, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_cost, regexp_replace(r.selling_price, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_price,
         regexp_replace(r.supplier_lead_time_days, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_lead
  FROM product_rows r JOIN upload_files f ON f.upload_id = r.upload_id AND f.kind = 'products'
), products_typed AS (
  SELECT *, (CASE WHEN c_cost = '' THEN 0::DECIMAL(38,10) WHEN regexp_matches(c_cost, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(c_cost AS DECIMAL(38,10)) END) AS cost, (CASE WHEN c_price = '' THEN 0::DECIMAL(38,10) WHEN regexp_matches(c_price, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(c_price AS DECIMAL(38,10)) END) AS price,
         (c_lead IS NOT NULL AND regexp_matches(c_lead, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) AS lead_numeric,
         (c_lead = '' OR regexp_matches(c_lead, '^[+-]?([0-9]+(\.0*)?|\.0+)$')) AS lead_whole, (CASE WHEN c_lead = '' THEN 0 WHEN regexp_matches(c_lead, '^[+-]?([0-9]+(\.0*)?|\.0+)$') THEN coalesce(TRY_CAST(nullif(nullif(nullif(regexp_extract(c_lead, '^([+-]?[0-9]*)', 1), ''), '+'), '-') AS HUGEINT), 0) END) AS lead_value
  FROM products
), products_checked AS (
  SELECT *, NOT ((sku IS NULL OR sku = '') OR (name IS NULL OR name = '') OR (category IS NULL OR category = '') OR length(name) > 255
                 OR NOT (cost IS NOT NULL AND abs(round(cost, 2)) < 100000000) OR NOT (price IS NOT NULL AND abs(round(price, 2)) < 100000000)
                 OR (lead_numeric AND NOT lead_whole)
                 OR (lead_numeric AND (lead_value IS NULL OR abs(lead_value) > 2147483647))) AS ok
  FROM products_typed
), ref AS (SELECT max(sale_date) AS today FROM sales_ledger),
stock AS (
  SELECT r.upload_id, r.row_no, f.uploaded_at, regexp_replace(r.sku, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS sku, regexp_replace(r.current_stock, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_stock,
         regexp_replace(r.snapshot_date, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_date
  FROM stock_rows r JOIN upload_files f ON f.upload_id = r.upload_id AND f.kind = 'inventory'
), stock_typed AS (
  SELECT s.*, CASE WHEN c_stock IS NOT NULL AND (c_stock = '' OR regexp_matches(c_stock, '^[+-]?([0-9]+(\.0*)?|\.0+)$')) THEN (CASE WHEN c_stock = '' THEN 0 WHEN regexp_matches(c_stock, '^[+-]?([0-9]+(\.0*)?|\.0+)$') THEN coalesce(TRY_CAST(nullif(nullif(nullif(regexp_extract(c_stock, '^([+-]?[0-9]*)', 1), ''), '+'), '-') AS HUGEINT), 0) END) END AS stock_value,
         CASE WHEN (c_date IS NULL OR c_date = '') THEN ref.today ELSE (CASE WHEN regexp_matches(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), 1, 10), '%Y-%m-%d')::DATE WHEN regexp_matches(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$') THEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 3) AS BIGINT) BETWEEN 1 AND 9999 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 2))) BETWEEN 1 AND 12 AND TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 1) AS BIGINT) BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 3) AS BIGINT), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 2))), TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 1) AS BIGINT)), '%Y-%m-%d')::DATE END) WHEN regexp_matches(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$') THEN (CASE WHEN (CASE WHEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) < 100 THEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) + 2000 ELSE (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) END) BETWEEN 1 AND 9999 AND (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) END) BETWEEN 1 AND 12 AND (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) END) BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', (CASE WHEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) < 100 THEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) + 2000 ELSE (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) END), (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) END), (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) END)), '%Y-%m-%d')::DATE END) END) END AS snap
  FROM stock s CROSS JOIN ref
), stock_checked AS (
  SELECT *, NOT ((sku IS NULL OR sku = '') OR stock_value IS NULL OR stock_value < 0 OR stock_value > 2147483647 OR snap IS NULL) AS ok
  FROM stock_typed
), sales AS (
  SELECT r.upload_id, r.row_no, f.uploaded_at, regexp_replace(r.transaction_id, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_id, regexp_replace(r.sku, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS sku,
         regexp_replace(r.quantity, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_qty, regexp_replace(r.unit_price, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_price, regexp_replace(r.total_amount, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_total,
         regexp_replace(r.sale_date, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_date, regexp_replace(r.channel, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c_channel
  FROM sale_rows r JOIN upload_files f ON f.upload_id = r.upload_id AND f.kind = 'sales'
), sales_typed AS (
  SELECT *, CASE WHEN c_qty IS NOT NULL AND (c_qty = '' OR regexp_matches(c_qty, '^[+-]?([0-9]+(\.0*)?|\.0+)$')) THEN (CASE WHEN c_qty = '' THEN 0 WHEN regexp_matches(c_qty, '^[+-]?([0-9]+(\.0*)?|\.0+)$') THEN coalesce(TRY_CAST(nullif(nullif(nullif(regexp_extract(c_qty, '^([+-]?[0-9]*)', 1), ''), '+'), '-') AS HUGEINT), 0) END) END AS qty,
         (CASE WHEN c_price = '' THEN 0::DECIMAL(38,10) WHEN regexp_matches(c_price, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(c_price AS DECIMAL(38,10)) END) AS price,
         CASE WHEN c_total IS NOT NULL THEN (CASE WHEN c_total = '' THEN 0::DECIMAL(38,10) WHEN regexp_matches(c_total, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(c_total AS DECIMAL(38,10)) END) END AS total_cell,
         (CASE WHEN regexp_matches(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), 1, 10), '%Y-%m-%d')::DATE WHEN regexp_matches(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$') THEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 3) AS BIGINT) BETWEEN 1 AND 9999 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 2))) BETWEEN 1 AND 12 AND TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 1) AS BIGINT) BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 3) AS BIGINT), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 2))), TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 1) AS BIGINT)), '%Y-%m-%d')::DATE END) WHEN regexp_matches(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$') THEN (CASE WHEN (CASE WHEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) < 100 THEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) + 2000 ELSE (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) END) BETWEEN 1 AND 9999 AND (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) END) BETWEEN 1 AND 12 AND (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) END) BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', (CASE WHEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) < 100 THEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) + 2000 ELSE (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) END), (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) END), (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(c_date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) END)), '%Y-%m-%d')::DATE END) END) AS sold_on
  FROM sales
), sales_valued AS (
  SELECT *, CASE WHEN total_cell IS NOT NULL AND total_cell <> 0 THEN round(total_cell, 2)
                 ELSE round(qty * price, 2) END AS total
  FROM sales_typed
), sales_checked AS (
  SELECT *, NOT ((sku IS NULL OR sku = '') OR qty IS NULL OR qty <= 0 OR qty > 2147483647 OR NOT (price IS NOT NULL AND abs(round(price, 2)) < 100000000)
                 OR sold_on IS NULL OR abs(total) >= 100000000) AS ok,
         CASE WHEN (c_id IS NULL OR c_id = '') THEN 'GEN-' || upload_id || '-' || row_no ELSE c_id END AS transaction_id,
         (c_id IS NULL OR c_id = '') AS generated
  FROM sales_valued
),
known AS (SELECT sku FROM product_catalog UNION SELECT sku FROM products_checked WHERE ok),
mentions AS (
  SELECT sku, 0::DECIMAL(10,2) AS p, uploaded_at, upload_id, row_no FROM stock_checked WHERE ok
  UNION ALL SELECT sku, price::DECIMAL(10,2), uploaded_at, upload_id, row_no FROM sales_checked WHERE ok
), first AS (
  SELECT sku, arg_min(p, (uploaded_at, upload_id, row_no)) AS p FROM mentions
  WHERE sku NOT IN (SELECT sku FROM known) GROUP BY sku
)
SELECT sku, 'Product ' || sku AS name, 'UNCATEGORIZED' AS category, 'UNKNOWN' AS supplier_id,
       greatest(round(p * 0.7, 2), 0)::DECIMAL(10,2) AS cost_price, greatest(p, 0)::DECIMAL(10,2) AS selling_price,
       7 AS supplier_lead_time_days
FROM first
