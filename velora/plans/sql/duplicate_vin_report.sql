WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events)
SELECT vin_number, count(*) AS valid_rows, count(DISTINCT sale_id) AS distinct_sale_ids, min(sale_id) AS kept_sale_id
FROM ev WHERE coalesce(ok_price, false) AND ok_req GROUP BY vin_number HAVING count(*) >= 2
