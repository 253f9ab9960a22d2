SELECT min(path) AS first_path, count(*) AS copies, max(length) AS length
FROM bronze_documents WHERE length > 0 GROUP BY content HAVING count(*) >= 2
