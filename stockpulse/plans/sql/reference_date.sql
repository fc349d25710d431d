-- the analysis date: the latest sale date
SELECT max(sale_date) AS ref_date FROM sales_ledger
