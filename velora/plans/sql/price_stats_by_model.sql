SELECT model_name, count(*) AS cars, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM sale_ledger WHERE (model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL) GROUP BY model_name
