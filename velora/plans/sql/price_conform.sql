SELECT source_file, ingest_time, price, CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price, ' ') AS DOUBLE) END AS price_value FROM sale_events
