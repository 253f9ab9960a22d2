SELECT model_name, sum(price) AS total_revenue, count(*) AS cars_sold FROM sale_ledger WHERE (model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL) GROUP BY model_name
