WITH raw_l AS (
  SELECT *, row_number() OVER () - 1 AS _pos FROM listings
),
dedup_l AS (
  SELECT * FROM raw_l QUALIFY row_number() OVER (PARTITION BY id ORDER BY _pos) = 1
),
priced_l AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS price) FROM dedup_l
),
cap AS (
  SELECT count(price) AS priced_rows, quantile_cont(price, 0.99) AS price_cap FROM priced_l
)
SELECT (SELECT count(*) FROM priced_l) AS rows_deduplicated, priced_rows, price_cap,
       (SELECT count(*) FROM priced_l WHERE price <= (SELECT price_cap FROM cap)) AS rows_kept,
       (SELECT count(*) FROM priced_l) - (SELECT count(*) FROM priced_l WHERE price <= (SELECT price_cap FROM cap)) AS rows_removed
FROM cap
