WITH l AS (
  SELECT 'sale_id' AS column_name, sale_id AS value, true AS s FROM sale_events
  UNION ALL SELECT 'vin_number', vin_number, true FROM sale_events
  UNION ALL SELECT 'model_name', model_name, true FROM sale_events
  UNION ALL SELECT 'price', price, true FROM sale_events
  UNION ALL SELECT 'currency', currency, true FROM sale_events
  UNION ALL SELECT 'country', country, true FROM sale_events
  UNION ALL SELECT 'sale_timestamp', sale_timestamp, true FROM sale_events
  UNION ALL SELECT 'is_electric', CAST(is_electric AS VARCHAR), false FROM sale_events
  UNION ALL SELECT 'source_file', source_file, true FROM sale_events
  UNION ALL SELECT 'batch_id', CAST(batch_id AS VARCHAR), false FROM sale_events
  UNION ALL SELECT 'ingest_time', CAST(epoch_us(ingest_time) AS VARCHAR), false FROM sale_events)
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS null_count,
  count(*) FILTER (WHERE s AND value IS NOT NULL AND trim(value, ' ') = '') AS blank_count,
  count(DISTINCT value) AS distinct_count, count(*) AS total_count
FROM l GROUP BY column_name
