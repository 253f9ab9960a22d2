WITH landed AS (SELECT batch_id, count(*) AS n FROM (SELECT batch_id FROM sale_events UNION ALL SELECT batch_id FROM bronze_documents) GROUP BY batch_id),
ids AS (SELECT batch_id FROM landing_batches UNION SELECT batch_id FROM landed)
SELECT ids.batch_id, b.status, b.files_planned, coalesce(l.n, 0) AS landed, b.files_planned - coalesce(l.n, 0) AS missing
FROM ids LEFT JOIN landing_batches b ON b.batch_id = ids.batch_id LEFT JOIN landed l ON l.batch_id = ids.batch_id
