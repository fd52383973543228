WITH raw_r AS (
  SELECT *, row_number() OVER () - 1 AS _pos FROM reviews
),
dedup_r AS (
  SELECT * FROM raw_r QUALIFY row_number() OVER (PARTITION BY id ORDER BY _pos) = 1
)
SELECT listing_id, id, date, reviewer_id, reviewer_name, comments, review_scores_rating FROM dedup_r
