WITH g AS (SELECT model_name, total_revenue, cars_sold FROM model_totals
UNION ALL
SELECT model_name, sum(price), count(*) FROM sale_ledger WHERE (model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL) AND NOT EXISTS (SELECT 1 FROM model_totals) GROUP BY model_name),
r AS (
  SELECT 'revenue_by_model' AS report, model_name AS item, total_revenue AS value, -total_revenue AS place FROM g
  UNION ALL SELECT 'cars_by_model', model_name, cars_sold, -cars_sold FROM g
  UNION ALL SELECT 'daily_revenue', CAST(sale_date AS VARCHAR), daily_revenue, 0 FROM (SELECT CAST(CASE WHEN regexp_full_match(sale_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(sale_timestamp, 1, 10) || ' ' || coalesce(nullif(regexp_extract(sale_timestamp, '^.{10}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1), ''), '00:00:00') AS TIMESTAMP) END AS DATE) AS sale_date, sum(price) AS daily_revenue FROM sale_ledger
WHERE price IS NOT NULL AND (CASE WHEN regexp_full_match(sale_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(sale_timestamp, 1, 10) || ' ' || coalesce(nullif(regexp_extract(sale_timestamp, '^.{10}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1), ''), '00:00:00') AS TIMESTAMP) END) IS NOT NULL GROUP BY 1 )
  UNION ALL SELECT 'sales_by_country', country, count(sale_id), -count(sale_id) FROM sale_ledger WHERE country IS NOT NULL GROUP BY country HAVING count(sale_id) > 0
  UNION ALL SELECT 'kpi', 'total_revenue', coalesce(sum(total_revenue), 0), 1 FROM g
  UNION ALL SELECT 'kpi', 'cars_sold', coalesce(sum(cars_sold), 0), 2 FROM g
  UNION ALL SELECT 'kpi', 'models_count', count(DISTINCT model_name), 3 FROM g
  UNION ALL SELECT 'kpi', 'electric_share', coalesce(100.0 * count(*) FILTER (WHERE is_electric) / nullif(count(is_electric), 0), 0), 4 FROM sale_ledger)
SELECT report, item, CAST(value AS DOUBLE) AS value, row_number() OVER (PARTITION BY report ORDER BY place, item) AS position FROM r
WHERE EXISTS (SELECT 1 FROM g) OR EXISTS (SELECT 1 FROM sale_ledger)
