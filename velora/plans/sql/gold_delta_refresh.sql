WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events), f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY sale_id ASC NULLS LAST, model_name ASC NULLS LAST, pv ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST, sale_timestamp ASC NULLS LAST, is_electric ASC NULLS LAST, ingest_time ASC NULLS LAST, batch_id ASC NULLS LAST, source_file ASC NULLS LAST) AS rn FROM ev WHERE coalesce(ok_price, false) AND ok_req) WHERE rn = 1),
changed AS (SELECT f.model_name AS new_model, f.vin_number AS new_vin, l.model_name AS old_model, l.price AS old_price, l.sale_id AS old_sale
FROM f FULL OUTER JOIN sale_ledger l ON f.vin_number = l.vin_number
WHERE l.vin_number IS NULL OR f.vin_number IS NULL OR NOT (
  f.sale_id IS NOT DISTINCT FROM l.sale_id AND f.model_name IS NOT DISTINCT FROM l.model_name AND f.pv IS NOT DISTINCT FROM l.price
  AND f.currency IS NOT DISTINCT FROM l.currency AND f.country IS NOT DISTINCT FROM l.country
  AND f.sale_timestamp IS NOT DISTINCT FROM l.sale_timestamp AND f.is_electric IS NOT DISTINCT FROM l.is_electric)),
before AS (SELECT model_name, sum(price) AS revenue, count(*) AS cars FROM sale_ledger WHERE trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL GROUP BY 1),
after AS (SELECT model_name, sum(pv) AS revenue, count(*) AS cars FROM f GROUP BY 1),
touched AS (SELECT new_model AS model_name FROM changed WHERE new_vin IS NOT NULL
  UNION SELECT old_model FROM changed WHERE trim(old_model, ' ') <> '' AND old_price IS NOT NULL AND old_sale IS NOT NULL)
SELECT t.model_name, coalesce(b.revenue, 0)::DOUBLE AS revenue_before, coalesce(b.cars, 0) AS cars_before,
  coalesce(a.revenue, 0)::DOUBLE AS revenue_after, coalesce(a.cars, 0) AS cars_after
FROM touched t LEFT JOIN before b USING (model_name) LEFT JOIN after a USING (model_name)
