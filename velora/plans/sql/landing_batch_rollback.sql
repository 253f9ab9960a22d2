WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events),
largest AS (SELECT batch_id FROM sale_events GROUP BY 1 ORDER BY count(*) DESC, batch_id LIMIT 1),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY sale_id ASC NULLS LAST, model_name ASC NULLS LAST, pv ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST, sale_timestamp ASC NULLS LAST, is_electric ASC NULLS LAST) AS rn FROM ev WHERE coalesce(ok_price, false) AND ok_req) WHERE rn = 1),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY sale_id ASC NULLS LAST, model_name ASC NULLS LAST, pv ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST, sale_timestamp ASC NULLS LAST, is_electric ASC NULLS LAST) AS rn FROM ev WHERE coalesce(ok_price, false) AND ok_req AND batch_id <> (SELECT batch_id FROM largest)) WHERE rn = 1)
SELECT o.vin_number, CASE WHEN n.vin_number IS NULL THEN 'removed' ELSE 'replaced' END AS change, o.sale_id AS old_sale_id, n.sale_id AS new_sale_id
FROM o LEFT JOIN n ON o.vin_number = n.vin_number
WHERE n.vin_number IS NULL OR o.sale_id IS DISTINCT FROM n.sale_id
  OR o.model_name IS DISTINCT FROM n.model_name
  OR o.pv IS DISTINCT FROM n.pv
  OR o.currency IS DISTINCT FROM n.currency
  OR o.country IS DISTINCT FROM n.country
  OR o.sale_timestamp IS DISTINCT FROM n.sale_timestamp
  OR o.is_electric IS DISTINCT FROM n.is_electric
