WITH clean_c AS (
  SELECT listing_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date, available, CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS price, adjusted_price, minimum_nights, maximum_nights, coalesce(available = 't', false) AS is_available FROM calendar
)
SELECT listing_id, count(*) AS priced_days, min(price) AS min_price, quantile_cont(price, 0.5) AS median_price,
       avg(price) AS avg_price, max(price) AS max_price FROM clean_c WHERE price IS NOT NULL GROUP BY listing_id
