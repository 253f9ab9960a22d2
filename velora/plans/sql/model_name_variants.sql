WITH p AS (SELECT model_name, count(*) AS rows FROM sale_events WHERE model_name IS NOT NULL AND trim(model_name, ' ') <> '' GROUP BY model_name),
c AS (SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(model_name), '\s+', ' ', 'g'), '^ | $', '', 'g')) AS canonical_name FROM p)
SELECT model_name, canonical_name, rows, count(*) OVER (PARTITION BY canonical_name) AS variants FROM c
