-- catalogue merged with valid product rows, the latest row winning per sku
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
),
fresh AS (
  SELECT sku, arg_max({'name': name, 'category': category,
         'supplier_id': CASE WHEN (supplier_id IS NULL OR supplier_id = '') THEN 'UNKNOWN' ELSE supplier_id END,
         'cost_price': round(cost, 2)::DECIMAL(10,2), 'selling_price': round(price, 2)::DECIMAL(10,2),
         'lead': (CASE WHEN lead_numeric THEN lead_value ELSE 7 END)::INTEGER},
         (uploaded_at, upload_id, row_no)) AS r
  FROM products_checked WHERE ok GROUP BY sku
)
SELECT sku, r.name, r.category, r.supplier_id, r.cost_price, r.selling_price, r.lead AS supplier_lead_time_days FROM fresh
UNION ALL
SELECT sku, name, category, supplier_id, cost_price, selling_price, supplier_lead_time_days
FROM product_catalog WHERE sku NOT IN (SELECT sku FROM fresh)
