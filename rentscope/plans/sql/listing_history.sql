WITH raw_l AS (
  SELECT *, row_number() OVER () - 1 AS _pos FROM listings
)
SELECT id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
       price, availability_365, review_scores_rating,
       CASE WHEN row_number() OVER w > 1 THEN price IS DISTINCT FROM lag(price) OVER w END AS price_changed
FROM (SELECT id, CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_scraped AS DATE) END AS valid_from, price, availability_365, review_scores_rating
      FROM raw_l QUALIFY row_number() OVER (PARTITION BY id, last_scraped ORDER BY _pos DESC) = 1)
WINDOW w AS (PARTITION BY id ORDER BY valid_from)
