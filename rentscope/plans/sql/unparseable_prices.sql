SELECT 'listings' AS table_name, price AS price_text, count(*) AS rows FROM listings
WHERE price IS NOT NULL AND (CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END) IS NULL GROUP BY price
UNION ALL
SELECT 'calendar', t, count(*) FROM (SELECT price AS t FROM calendar UNION ALL SELECT adjusted_price FROM calendar)
WHERE t IS NOT NULL AND (CASE WHEN regexp_full_match(replace(replace(t, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(replace(t, '$', ''), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(replace(t, '$', ''), ',', '') AS DOUBLE) END) IS NULL GROUP BY t
