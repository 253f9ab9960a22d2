SELECT country, model_rank, model_name, total_revenue FROM (
  SELECT country, model_name, sum(price) AS total_revenue,
    row_number() OVER (PARTITION BY country ORDER BY sum(price) DESC, model_name ASC) AS model_rank
  FROM sale_ledger WHERE (model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL) AND country IS NOT NULL GROUP BY country, model_name) WHERE model_rank <= 3
