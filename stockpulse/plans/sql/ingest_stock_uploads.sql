-- stored snapshots upserted with valid stock rows by (sku, snapshot_date)
WITH ref AS (SELECT max(sale_date) AS today FROM sales_ledger),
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
),
fresh AS (
  SELECT sku, snap AS snapshot_date, arg_max(stock_value, (uploaded_at, upload_id, row_no))::INTEGER AS current_stock
  FROM stock_checked WHERE ok GROUP BY sku, snap
)
SELECT sku, current_stock, snapshot_date FROM fresh
UNION ALL
SELECT s.sku, s.current_stock, s.snapshot_date FROM stock_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.sku = s.sku AND f.snapshot_date = s.snapshot_date)
