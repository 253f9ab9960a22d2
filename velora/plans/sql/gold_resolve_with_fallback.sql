SELECT model_name, total_revenue, cars_sold FROM model_totals
UNION ALL
SELECT model_name, sum(price), count(*) FROM sale_ledger WHERE (model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL) AND NOT EXISTS (SELECT 1 FROM model_totals) GROUP BY model_name
