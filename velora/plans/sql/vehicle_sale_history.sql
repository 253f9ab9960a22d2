WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events),
v AS (SELECT *, row(vin_number, sale_id, model_name, pv, currency, country, sale_timestamp, is_electric) AS state FROM ev WHERE coalesce(ok_price, false) AND ok_req),
c AS (SELECT *, lag(state) OVER (PARTITION BY vin_number ORDER BY ingest_time, source_file) AS before FROM v)
SELECT vin_number, row_number() OVER w AS version, sale_id, model_name, pv AS price, currency, country, sale_timestamp, is_electric,
  ingest_time AS valid_from, lead(ingest_time) OVER w AS valid_to
FROM c WHERE state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY vin_number ORDER BY ingest_time, source_file)
