WITH e AS (SELECT count(*) AS n, count(*) FILTER (regexp_full_match(vin_number, '\s*XK7TS000000000001\s*', 'i')) AS gone FROM sale_events),
l AS (SELECT *, coalesce(regexp_full_match(vin_number, '\s*XK7TS000000000001\s*', 'i'), false) AS gone FROM sale_ledger),
c AS (SELECT * FROM l WHERE trim(model_name, ' ') <> '' AND price IS NOT NULL AND sale_id IS NOT NULL)
SELECT 'raw' AS layer, n AS rows_before, gone AS rows_removed FROM e
UNION ALL SELECT 'cleaned', count(*), count(*) FILTER (gone) FROM l
UNION ALL SELECT 'aggregate', count(DISTINCT model_name), count(DISTINCT model_name) - count(DISTINCT model_name) FILTER (NOT gone) FROM c
