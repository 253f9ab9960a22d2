SELECT currency, count(*) AS sales, sum(price) AS revenue FROM sale_ledger WHERE (model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL) GROUP BY currency
