WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events), c AS (SELECT *, CASE WHEN NOT coalesce(ok_price, false) THEN 'price' WHEN NOT ok_req THEN 'required_fields' END AS reason FROM ev)
SELECT count(*) AS input_count,
  count(*) FILTER (WHERE reason = 'price') AS removed_by_price,
  count(*) FILTER (WHERE reason = 'required_fields') AS removed_by_required_fields,
  count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT vin_number) FILTER (WHERE reason IS NULL) AS removed_as_duplicates,
  count(DISTINCT vin_number) FILTER (WHERE reason IS NULL) AS final_count
FROM c
