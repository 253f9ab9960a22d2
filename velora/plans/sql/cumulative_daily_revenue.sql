WITH d AS (SELECT CAST(CASE WHEN regexp_full_match(sale_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(sale_timestamp, 1, 10) || ' ' || coalesce(nullif(regexp_extract(sale_timestamp, '^.{10}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS DATE) AS sale_date, sum(price) AS daily_revenue FROM sale_ledger
WHERE price IS NOT NULL AND (CASE WHEN regexp_full_match(sale_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(sale_timestamp, 1, 10) || ' ' || coalesce(nullif(regexp_extract(sale_timestamp, '^.{10}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1), ''), '00:00:00') AS TIMESTAMP) END) IS NOT NULL GROUP BY 1)
SELECT sale_date, daily_revenue, sum(daily_revenue) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue FROM d ORDER BY 1
