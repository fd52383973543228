WITH raw_l AS (
  SELECT *, row_number() OVER () - 1 AS _pos FROM listings
),
raw_r AS (
  SELECT *, row_number() OVER () - 1 AS _pos FROM reviews
)
SELECT 'listings' AS table_name, id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_pos) FROM raw_l x WHERE x.id = l.id)) AS versions,
       arg_min(last_scraped, _pos) AS kept_first_scrape
FROM raw_l l GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'reviews', id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_pos) FROM raw_r x WHERE x.id = r.id)), CAST(NULL AS VARCHAR)
FROM raw_r r GROUP BY id HAVING count(*) > 1
