WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events), d AS (SELECT CAST(CASE WHEN regexp_full_match(sale_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(sale_timestamp, 1, 10) || ' ' || coalesce(nullif(regexp_extract(sale_timestamp, '^.{10}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS DATE) AS sale_date, ingest_time FROM ev WHERE coalesce(ok_price, false) AND ok_req)
SELECT sale_date, count(*) AS rows,
  count(*) FILTER (WHERE ingest_time >= CAST(sale_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_rows,
  100.0 * count(*) FILTER (WHERE ingest_time >= CAST(sale_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') / count(*) AS late_share
FROM d WHERE sale_date IS NOT NULL GROUP BY sale_date
