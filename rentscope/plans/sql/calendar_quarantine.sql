SELECT listing_id, date, available, price, reason FROM (
  SELECT *, CASE WHEN (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END) IS NULL THEN 'bad_date'
                 WHEN available IS NULL OR available NOT IN ('t', 'f') THEN 'bad_available'
                 WHEN price IS NOT NULL AND (CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END) IS NULL THEN 'bad_price' END AS reason
  FROM calendar) WHERE reason IS NOT NULL
