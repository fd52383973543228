WITH raw_l AS (
  SELECT *, row_number() OVER () - 1 AS _pos FROM listings
)
SELECT hood AS neighbourhood_cleansed, count(*) AS listings,
       count_if(first_price IS DISTINCT FROM last_price) AS changed,
       avg(CASE WHEN first_price <> 0 THEN 100 * (last_price / first_price - 1) END) AS avg_change_pct
FROM (SELECT id, count(*) AS n, arg_min(p, d) AS first_price, arg_max(p, d) AS last_price, arg_max(h, d) AS hood
      FROM (SELECT id, CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_scraped AS DATE) END AS d, CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS p, neighbourhood_cleansed AS h
            FROM raw_l QUALIFY row_number() OVER (PARTITION BY id, last_scraped ORDER BY _pos DESC) = 1)
      GROUP BY id)
WHERE n > 1 AND hood IS NOT NULL GROUP BY hood
