SELECT sale_id, vin_number, model_name, price, currency, country, sale_timestamp, is_electric, source_file, batch_id, ingest_time
FROM (SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY sale_id ASC NULLS LAST, ingest_time ASC NULLS LAST, batch_id ASC NULLS LAST, source_file ASC NULLS LAST) AS rn FROM sale_events)
WHERE rn = 1
