WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY sale_id ASC NULLS LAST, model_name ASC NULLS LAST, pv ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST, sale_timestamp ASC NULLS LAST, is_electric ASC NULLS LAST) AS rn FROM ev WHERE coalesce(ok_price, false) AND ok_req) WHERE rn = 1),
l AS (SELECT vin_number, CASE WHEN NOT coalesce(isfinite(price) AND price > 0, false) THEN 'price'
  WHEN coalesce(trim(vin_number, ' '), '') = '' OR coalesce(trim(sale_id, ' '), '') = '' OR coalesce(trim(model_name, ' '), '') = '' THEN 'required_fields' END AS reason FROM sale_ledger)
SELECT l.vin_number, reason, CASE WHEN f.vin_number IS NULL THEN 'removed' ELSE 'replaced' END AS action, f.sale_id AS new_sale_id
FROM l LEFT JOIN f ON l.vin_number = f.vin_number WHERE reason IS NOT NULL
