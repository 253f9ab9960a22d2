SELECT CAST(coalesce(sum(total_revenue), 0.0) AS DOUBLE) AS total_revenue, CAST(coalesce(sum(cars_sold), 0) AS BIGINT) AS cars_sold,
  count(DISTINCT model_name) AS models_count,
  (SELECT CASE WHEN count(is_electric) > 0 THEN 100.0 * count(*) FILTER (WHERE is_electric) / count(is_electric) ELSE 0.0 END FROM sale_ledger) AS electric_share
FROM model_totals
