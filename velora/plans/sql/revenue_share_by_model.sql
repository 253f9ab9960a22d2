WITH c AS (SELECT * FROM sale_ledger WHERE (model_name IS NOT NULL AND trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL)), t AS (SELECT sum(price) AS t FROM c)
SELECT model_name, sum(price) AS total_revenue, CASE WHEN max(t.t) <> 0 THEN 100.0 * sum(price) / max(t.t) END AS revenue_share
FROM c, t GROUP BY model_name
