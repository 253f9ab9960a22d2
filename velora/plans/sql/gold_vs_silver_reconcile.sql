WITH r AS (SELECT model_name, sum(price) AS rr, count(*) AS rc FROM sale_ledger WHERE (model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL) GROUP BY model_name)
SELECT coalesce(p.model_name, r.model_name) AS model_name, p.total_revenue AS published_revenue, r.rr AS recomputed_revenue,
  p.cars_sold AS published_cars, r.rc AS recomputed_cars, r.rr - p.total_revenue AS revenue_diff, r.rc - p.cars_sold AS cars_diff
FROM model_totals p FULL OUTER JOIN r ON p.model_name = r.model_name
