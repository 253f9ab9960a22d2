SELECT model_name, count(*) FILTER (WHERE is_electric) AS flag_true,
  count(*) FILTER (WHERE NOT is_electric) AS flag_false, count(*) FILTER (WHERE is_electric IS NULL) AS flag_null
FROM sale_events GROUP BY model_name
