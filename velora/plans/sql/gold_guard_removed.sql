SELECT count(*) AS silver_rows, count(*) FILTER (WHERE NOT coalesce((model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL), false)) AS removed_before_aggregation FROM sale_ledger
