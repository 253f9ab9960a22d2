SELECT country, count(*) AS sales FROM sale_ledger WHERE country IS NOT NULL AND sale_id IS NOT NULL GROUP BY country ORDER BY sales DESC, country ASC
