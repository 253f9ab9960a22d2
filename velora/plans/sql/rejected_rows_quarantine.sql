WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events), c AS (SELECT *, CASE WHEN NOT coalesce(ok_price, false) THEN 'price' WHEN NOT ok_req THEN 'required_fields' END AS reason FROM ev),
r AS (SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY reason IS NULL, vin_number ORDER BY sale_id ASC NULLS LAST, model_name ASC NULLS LAST, pv ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST, sale_timestamp ASC NULLS LAST, is_electric ASC NULLS LAST, ingest_time ASC NULLS LAST, batch_id ASC NULLS LAST, source_file ASC NULLS LAST) END AS rn FROM c)
SELECT sale_id, vin_number, model_name, price, currency, country, sale_timestamp, is_electric, source_file, batch_id, ingest_time,
  coalesce(reason, 'duplicate') AS reject_reason
FROM r WHERE reason IS NOT NULL OR rn > 1
