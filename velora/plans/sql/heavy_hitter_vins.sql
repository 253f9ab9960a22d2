WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events), v AS (SELECT * FROM ev WHERE coalesce(ok_price, false) AND ok_req),
n AS (SELECT count(*) AS n FROM v)
SELECT vin_number, CAST(count(*) AS DOUBLE) AS est_rows, 100.0 * count(*) / max(n.n) AS share
FROM v, n GROUP BY vin_number HAVING count(*) * 100.0 >= max(n.n) * 1.0
