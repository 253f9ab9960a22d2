SELECT path, length FROM bronze_documents
WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.json' AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.') AND length > 0
