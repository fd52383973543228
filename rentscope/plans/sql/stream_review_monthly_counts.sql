WITH raw_r AS (
  SELECT *, row_number() OVER () - 1 AS _pos FROM reviews
),
dedup_r AS (
  SELECT * FROM raw_r QUALIFY row_number() OVER (PARTITION BY id ORDER BY _pos) = 1
)
SELECT listing_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS reviews, count(review_scores_rating) AS rated
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d FROM dedup_r) WHERE d IS NOT NULL GROUP BY 1, 2
