WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events), c AS (
  SELECT vin_number, sale_id, model_name, price, currency, country, sale_timestamp, is_electric, 0 AS src FROM sale_ledger
  UNION ALL SELECT vin_number, sale_id, model_name, pv, currency, country, sale_timestamp, is_electric, 1 FROM ev WHERE coalesce(ok_price, false) AND ok_req),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY (sale_id IS NULL OR trim(sale_id, ' ') = '') ASC, sale_id ASC NULLS LAST,
  model_name ASC NULLS LAST, price ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST, sale_timestamp ASC NULLS LAST, is_electric ASC NULLS LAST, src ASC) AS rn FROM c) WHERE rn = 1)
SELECT model_name, sum(price) AS total_revenue, count(*) AS cars_sold FROM m WHERE (model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL) GROUP BY model_name
