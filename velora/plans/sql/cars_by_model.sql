SELECT model_name, cars_sold, row_number() OVER (ORDER BY cars_sold DESC, model_name ASC) AS cars_rank FROM model_totals
