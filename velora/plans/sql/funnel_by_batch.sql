WITH ev AS (SELECT *, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS pv, (CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END) > 0 AS ok_price, (vin_number IS NOT NULL AND trim(vin_number, ' ') <> '' AND sale_id IS NOT NULL AND trim(sale_id, ' ') <> '' AND model_name IS NOT NULL AND trim(model_name, ' ') <> '') AS ok_req FROM sale_events), c AS (SELECT *, CASE WHEN NOT coalesce(ok_price, false) THEN 'price' WHEN NOT ok_req THEN 'required_fields' END AS reason FROM ev),
k AS (SELECT batch_id, row_number() OVER (PARTITION BY vin_number ORDER BY sale_id ASC NULLS LAST, model_name ASC NULLS LAST, pv ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST, sale_timestamp ASC NULLS LAST, is_electric ASC NULLS LAST, ingest_time ASC NULLS LAST, batch_id ASC NULLS LAST, source_file ASC NULLS LAST) AS rn FROM c WHERE reason IS NULL)
SELECT c.batch_id, count(*) AS input_count,
  count(*) FILTER (WHERE reason = 'price') AS removed_by_price,
  count(*) FILTER (WHERE reason = 'required_fields') AS removed_by_required_fields,
  count(*) FILTER (WHERE reason IS NULL) - coalesce(max(kb.kept), 0) AS removed_as_duplicates,
  coalesce(max(kb.kept), 0) AS final_count
FROM c LEFT JOIN (SELECT batch_id, count(*) AS kept FROM k WHERE rn = 1 GROUP BY batch_id) kb ON c.batch_id = kb.batch_id
GROUP BY c.batch_id
