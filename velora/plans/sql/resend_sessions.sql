WITH e AS (SELECT *, lag(ingest_time) OVER (PARTITION BY vin_number ORDER BY ingest_time) AS before FROM sale_events WHERE trim(vin_number, ' ') <> ''),
b AS (SELECT *, count(*) FILTER (before IS NULL OR ingest_time - before > INTERVAL 30 MINUTE) OVER (PARTITION BY vin_number ORDER BY ingest_time) AS burst FROM e)
SELECT vin_number, min(ingest_time) AS burst_start, max(ingest_time) AS burst_end, count(*) AS landed_rows, count(DISTINCT sale_id) AS distinct_sale_ids
FROM b GROUP BY vin_number, burst HAVING count(*) >= 2
