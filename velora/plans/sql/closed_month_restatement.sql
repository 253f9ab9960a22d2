WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events),
v AS (SELECT *, date_trunc('month', CAST(CASE WHEN regexp_full_match(sale_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(sale_timestamp, 1, 10) || ' ' || coalesce(nullif(regexp_extract(sale_timestamp, '^.{10}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS DATE)) AS sale_month FROM ev WHERE coalesce(ok_price, false) AND ok_req),
m AS (SELECT DISTINCT sale_month AS closed FROM v WHERE sale_month IS NOT NULL),
at_close AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY closed, vin_number ORDER BY sale_id ASC NULLS LAST, model_name ASC NULLS LAST, pv ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST, sale_timestamp ASC NULLS LAST, is_electric ASC NULLS LAST) AS rn
  FROM v JOIN m ON ingest_time < CAST(closed + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC') WHERE rn = 1 AND sale_month = closed),
now AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY sale_id ASC NULLS LAST, model_name ASC NULLS LAST, pv ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST, sale_timestamp ASC NULLS LAST, is_electric ASC NULLS LAST) AS rn FROM v) WHERE rn = 1 AND sale_month IS NOT NULL),
b AS (SELECT sale_month, model_name, pv AS close_price, NULL AS now_price FROM at_close UNION ALL SELECT sale_month, model_name, NULL, pv FROM now)
SELECT CAST(sale_month AS DATE) AS sale_month, model_name, coalesce(sum(close_price), 0.0) AS revenue_at_close, count(close_price) AS cars_at_close,
  coalesce(sum(now_price), 0.0) AS revenue_now, count(now_price) AS cars_now
FROM b GROUP BY ALL
