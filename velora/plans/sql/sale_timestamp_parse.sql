SELECT source_file, ingest_time, sale_timestamp, t AS sale_time, CAST(t AS DATE) AS sale_date
FROM (SELECT *, CASE WHEN regexp_full_match(sale_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(sale_timestamp, 1, 10) || ' ' || coalesce(nullif(regexp_extract(sale_timestamp, '^.{10}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS t FROM sale_events)
