SELECT sale_id, count(DISTINCT vin_number) AS vin_count, count(*) AS row_count
FROM sale_events WHERE sale_id IS NOT NULL AND trim(sale_id, ' ') <> ''
GROUP BY sale_id HAVING count(DISTINCT vin_number) >= 2
