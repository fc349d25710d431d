-- layout and data row count of every combined upload
WITH named AS (
  SELECT upload_id, uploaded_at, list_transform(header, lambda h: regexp_replace(lower(regexp_replace(h, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+', '_', 'g')) AS names FROM upload_files WHERE kind = 'combined'
), counted AS (
  SELECT n.*, (SELECT count(*) FROM export_lines l WHERE l.upload_id = n.upload_id) AS data_rows FROM named n
), typed_layouts AS (SELECT *, CASE WHEN coalesce(nullif(list_position(names, 'product_line'), 0), nullif(list_position(names, 'productline'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'date'), 0), nullif(list_position(names, 'sale_date'), 0), nullif(list_position(names, 'saledate'), 0)) IS NOT NULL THEN 'supermarket' WHEN coalesce(nullif(list_position(names, 'stockcode'), 0), nullif(list_position(names, 'stock_code'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'description'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'invoicedate'), 0), nullif(list_position(names, 'invoice_date'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) IS NOT NULL THEN 'online_retail' WHEN coalesce(nullif(list_position(names, 'sku'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'sale_date'), 0), nullif(list_position(names, 'saledate'), 0), nullif(list_position(names, 'date'), 0)) IS NOT NULL AND coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) IS NOT NULL THEN 'sales_only' END AS fmt FROM counted),
layouts AS (
  SELECT upload_id, uploaded_at, data_rows, CASE WHEN data_rows > 0 THEN fmt END AS format, CASE WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'stockcode'), 0), nullif(list_position(names, 'stock_code'), 0)) END AS pos_code, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'cost_of_goods_sold'), 0), nullif(list_position(names, 'cost_of_goods'), 0), nullif(list_position(names, 'cogs'), 0)) END AS pos_cogs, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'date'), 0), nullif(list_position(names, 'sale_date'), 0), nullif(list_position(names, 'saledate'), 0)) WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'invoicedate'), 0), nullif(list_position(names, 'invoice_date'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'sale_date'), 0), nullif(list_position(names, 'saledate'), 0), nullif(list_position(names, 'date'), 0)) END AS pos_date, CASE WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'description'), 0)) END AS pos_desc, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'invoice_id'), 0), nullif(list_position(names, 'invoiceid'), 0), nullif(list_position(names, 'transaction_id'), 0)) WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'invoiceno'), 0), nullif(list_position(names, 'invoice_no'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'transaction_id'), 0), nullif(list_position(names, 'invoice_id'), 0)) END AS pos_invoice, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'product_line'), 0), nullif(list_position(names, 'productline'), 0)) END AS pos_line, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'payment'), 0), nullif(list_position(names, 'channel'), 0)) END AS pos_payment, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'unit_price'), 0), nullif(list_position(names, 'unitprice'), 0)) END AS pos_price, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) WHEN fmt = 'online_retail' THEN coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'quantity'), 0), nullif(list_position(names, 'qty'), 0)) END AS pos_qty, CASE WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'sku'), 0)) END AS pos_sku, CASE WHEN fmt = 'supermarket' THEN coalesce(nullif(list_position(names, 'total'), 0), nullif(list_position(names, 'total_amount'), 0)) WHEN fmt = 'sales_only' THEN coalesce(nullif(list_position(names, 'total_amount'), 0), nullif(list_position(names, 'total'), 0)) END AS pos_total
  FROM typed_layouts
)
SELECT upload_id, format, data_rows::BIGINT AS data_rows FROM layouts
