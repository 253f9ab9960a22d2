SELECT country, count(is_electric) AS flagged, count(*) FILTER (WHERE is_electric) AS electric,
  CASE WHEN count(is_electric) > 0 THEN 100.0 * count(*) FILTER (WHERE is_electric) / count(is_electric) ELSE 0.0 END AS electric_share
FROM sale_ledger WHERE country IS NOT NULL GROUP BY country
