-- sales of the newest combined upload that splits into products and sales
WITH named AS (
  SELECT upload_id, uploaded_at, list_transform(header, lambda h: regexp_replace(lower(regexp_replace(h, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+', '_', 'g')) AS names FROM upload_files WHERE kind = 'combined'
), counted AS (
  SELECT n.*, (SELECT count(*) FROM export_lines l WHERE l.upload_id = n.upload_id) AS data_rows FROM named n
), typed_layouts AS (SELECT *, CASE WHEN coalesce(nullif(list_position(names, 'product_line'), 0), nullif(list_position(names, 'productline'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'date'), 0), nullif(list_position(names, 'sale_date'), 0), nullif(list_position(names, 'saledate'), 0)) IS NOT NULL THEN 'supermarket' WHEN coalesce(nullif(list_position(names, 'stockcode'), 0), nullif(list_position(names, 'stock_code'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'description'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'invoicedate'), 0), nullif(list_position(names, 'invoice_date'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) IS NOT NULL THEN 'online_retail' WHEN coalesce(nullif(list_position(names, 'sku'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'sale_date'), 0), nullif(list_position(names, 'saledate'), 0), nullif(list_position(names, 'date'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) IS NOT NULL THEN 'sales_only' END AS fmt FROM counted),
layouts AS (
  SELECT upload_id, uploaded_at, data_rows, CASE WHEN data_rows > 0 THEN fmt END AS format, CASE WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'stockcode'), 0), nullif(list_position(names, 'stock_code'), 0)) END AS pos_code, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'cost_of_goods_sold'), 0), nullif(list_position(names, 'cost_of_goods'), 0), nullif(list_position(names, 'cogs'), 0)) END AS pos_cogs, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'date'), 0), nullif(list_position(names, 'sale_date'), 0), nullif(list_position(names, 'saledate'), 0)) WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'invoicedate'), 0), nullif(list_position(names, 'invoice_date'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'sale_date'), 0), nullif(list_position(names, 'saledate'), 0), nullif(list_position(names, 'date'), 0)) END AS pos_date, CASE WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'description'), 0)) END AS pos_desc, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'invoice_id'), 0), nullif(list_position(names, 'invoiceid'), 0), nullif(list_position(names, 'transaction_id'), 0)) WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'invoiceno'), 0), nullif(list_position(names, 'invoice_no'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'transaction_id'), 0), nullif(list_position(names, 'invoice_id'), 0)) END AS pos_invoice, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'product_line'), 0), nullif(list_position(names, 'productline'), 0)) END AS pos_line, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'payment'), 0), nullif(list_position(names, 'channel'), 0)) END AS pos_payment, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) END AS pos_price, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) END AS pos_qty, CASE WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'sku'), 0)) END AS pos_sku, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'total'), 0), nullif(list_position(names, 'total_amount'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'total_amount'), 0), nullif(list_position(names, 'total'), 0)) END AS pos_total
  FROM typed_layouts
), cells AS (
  SELECT l.upload_id, y.uploaded_at, y.format, l.row_no, regexp_replace(l.fields[y.pos_code], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS code, regexp_replace(l.fields[y.pos_cogs], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS cogs, regexp_replace(l.fields[y.pos_date], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS date, regexp_replace(l.fields[y.pos_desc], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS "desc", regexp_replace(l.fields[y.pos_invoice], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS invoice, regexp_replace(l.fields[y.pos_line], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS line, regexp_replace(l.fields[y.pos_payment], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS payment, regexp_replace(l.fields[y.pos_price], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS price, regexp_replace(l.fields[y.pos_qty], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS qty, regexp_replace(l.fields[y.pos_sku], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS sku, regexp_replace(l.fields[y.pos_total], '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS total
  FROM export_lines l JOIN layouts y ON y.upload_id = l.upload_id AND y.format IS NOT NULL
), parsed AS (SELECT *, (CASE WHEN regexp_matches(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), 1, 10), '%Y-%m-%d')::DATE WHEN regexp_matches(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$') THEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 3) AS BIGINT) BETWEEN 1 AND 9999 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 2))) BETWEEN 1 AND 12 AND TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 1) AS BIGINT) BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 3) AS BIGINT), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 2))), TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$', 1) AS BIGINT)), '%Y-%m-%d')::DATE END) WHEN regexp_matches(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$') THEN (CASE WHEN (CASE WHEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) < 100 THEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) + 2000 ELSE (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) END) BETWEEN 1 AND 9999 AND (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) END) BETWEEN 1 AND 12 AND (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) END) BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', (CASE WHEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) < 100 THEN (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) + 2000 ELSE (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) END) END), (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) END), (CASE WHEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 1) AS BIGINT) > 31 THEN TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 3) AS BIGINT) ELSE TRY_CAST(regexp_extract(regexp_replace(date, '(?s) .*|([0-9])T.*', '\1'), '^([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)$', 2) AS BIGINT) END)), '%Y-%m-%d')::DATE END) END) AS sale_date FROM cells), typed AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(price, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?', 0), '') AS DECIMAL(38,10)) AS p, TRY_CAST(nullif(regexp_extract(qty, '^[+-]?[0-9]+', 0), '') AS BIGINT) AS q, TRY_CAST(nullif(regexp_extract(total, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?', 0), '') AS DECIMAL(38,10)) AS tot, TRY_CAST(nullif(regexp_extract(cogs, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?', 0), '') AS DECIMAL(38,10)) AS cg FROM parsed
), sm_rows AS (
  SELECT *, regexp_replace(regexp_replace(lower(regexp_replace(line, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+', '-', 'g'), '[^a-z0-9-]', '', 'g') || '-' || replace(round(p, 2)::DECIMAL(20,2)::VARCHAR, '.', '_') AS sku2 FROM typed WHERE format = 'supermarket' AND NOT (line IS NULL OR line = '') AND p > 0
), sm_kept AS (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY row_no) AS n FROM sm_rows WHERE q > 0 AND sale_date IS NOT NULL
), or_kept AS (
  SELECT * FROM typed WHERE format = 'online_retail' AND NOT (code IS NULL OR code = '') AND NOT ("desc" IS NULL OR "desc" = '')
         AND sale_date IS NOT NULL AND q > 0 AND p > 0
), so_kept AS (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY row_no) AS n, coalesce(p, 0) AS unit
  FROM typed WHERE format = 'sales_only' AND NOT (sku IS NULL OR sku = '') AND q > 0 AND sale_date IS NOT NULL
),
sales AS (
  SELECT upload_id, row_no, CASE WHEN (invoice IS NULL OR invoice = '') THEN 'tx-' || n ELSE invoice END AS transaction_id, sku2 AS sku,
         q::INTEGER AS quantity, round(p, 2)::DECIMAL(10,2) AS unit_price,
         round(CASE WHEN tot IS NOT NULL AND tot <> 0 THEN tot ELSE q * p END, 2)::DECIMAL(10,2) AS total_amount,
         sale_date, CASE WHEN contains(lower(payment), 'wallet') THEN 'online' ELSE 'offline' END AS channel
  FROM sm_kept
  UNION ALL
  SELECT upload_id, row_no, CASE WHEN (invoice IS NULL OR invoice = '') THEN 'tx-' || row_no ELSE invoice || '-' || (row_no - 1) END,
         code, q::INTEGER, round(p, 2)::DECIMAL(10,2), round(q * p, 2)::DECIMAL(10,2), sale_date, 'online'
  FROM or_kept
  UNION ALL
  SELECT upload_id, row_no, CASE WHEN (invoice IS NULL OR invoice = '') THEN 'tx-' || n ELSE invoice END, sku,
         q::INTEGER, round(unit, 2)::DECIMAL(10,2), round(coalesce(tot, q * unit), 2)::DECIMAL(10,2), sale_date, 'offline'
  FROM so_kept
), with_products AS (
  SELECT upload_id FROM sm_rows UNION SELECT upload_id FROM or_kept UNION SELECT upload_id FROM so_kept
), chosen AS (
  SELECT upload_id FROM layouts
  WHERE format IS NOT NULL AND upload_id IN (SELECT upload_id FROM with_products) AND upload_id IN (SELECT upload_id FROM sales)
  ORDER BY uploaded_at DESC, upload_id DESC LIMIT 1
)
SELECT upload_id, transaction_id, sku, quantity, unit_price, total_amount, sale_date, channel FROM sales WHERE upload_id IN (SELECT upload_id FROM chosen)
QUALIFY row_number() OVER (PARTITION BY upload_id, transaction_id ORDER BY row_no) = 1
