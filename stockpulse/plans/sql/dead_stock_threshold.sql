-- tiered percentile of non-negative stock values, clamped to [2000, 25000]
WITH latest AS (
  SELECT sku, arg_max(current_stock, snapshot_date) AS current_stock FROM stock_snapshots GROUP BY sku
), v AS (
  SELECT (l.current_stock * p.cost_price)::DOUBLE AS v FROM latest l JOIN product_catalog p USING (sku)
  WHERE l.current_stock * p.cost_price >= 0
), s AS (
  SELECT count(*) AS n, quantile_cont(v, 0.40) AS p40, quantile_cont(v, 0.60) AS p60,
         quantile_cont(v, 0.75) AS p75 FROM v
), t AS (
  SELECT n, CASE WHEN n < 200 THEN 'small' WHEN n < 2000 THEN 'medium' ELSE 'large' END AS tier,
         coalesce(CASE WHEN n < 200 THEN p40 WHEN n < 2000 THEN p60 ELSE p75 END, 0) AS pv FROM s
)
SELECT n::BIGINT AS n_valued, tier, pv::DOUBLE AS percentile_value,
       least(greatest(pv, 2000), 25000)::DOUBLE AS threshold FROM t
