WITH clean_c AS (
  SELECT listing_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date, available, CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS price, adjusted_price, minimum_nights, maximum_nights, coalesce(available = 't', false) AS is_available FROM calendar
),
cal_d AS (
  SELECT * FROM clean_c WHERE date IS NOT NULL
),
hol AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS hday FROM holidays WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END IS NOT NULL
),
typed AS (
  SELECT CASE WHEN date IN (SELECT hday FROM hol) THEN 'holiday' WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, NOT coalesce(available = 't', false) AS o, price FROM cal_d
)
SELECT day_type, rows, occupancy_rate, avg_price,
       occupancy_rate - (SELECT 100 * count_if(o) / count(*) FROM typed WHERE day_type = 'weekday') AS occupancy_uplift_pts,
       CASE WHEN w <> 0 THEN 100 * (avg_price / w - 1) END AS price_uplift_pct
FROM (SELECT day_type, count(*) AS rows, 100 * count_if(o) / count(*) AS occupancy_rate, avg(price) AS avg_price FROM typed GROUP BY 1),
     (SELECT avg(price) AS w FROM typed WHERE day_type = 'weekday')
