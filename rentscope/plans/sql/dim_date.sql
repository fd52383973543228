WITH clean_c AS (
  SELECT listing_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date, available, CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS price, adjusted_price, minimum_nights, maximum_nights, coalesce(available = 't', false) AS is_available FROM calendar
),
cal_d AS (
  SELECT * FROM clean_c WHERE date IS NOT NULL
),
hol AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS hday FROM holidays WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END IS NOT NULL
)
SELECT d AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day_of_month,
       strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend, d IN (SELECT hday FROM hol) AS is_holiday
FROM (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS d FROM cal_d)
