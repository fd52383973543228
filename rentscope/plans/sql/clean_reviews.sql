WITH raw_r AS (
  SELECT *, row_number() OVER () - 1 AS _pos FROM reviews
),
dedup_r AS (
  SELECT * FROM raw_r QUALIFY row_number() OVER (PARTITION BY id ORDER BY _pos) = 1
),
r1 AS (
  SELECT listing_id, id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date, reviewer_id, coalesce(reviewer_name, 'Anonymous') AS reviewer_name, coalesce(comments, 'No comment provided') AS comments, review_scores_rating FROM dedup_r
),
rcount AS (
  SELECT reviewer_id AS _rid, count(*) AS reviews_by_reviewer FROM r1 WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
),
clean_r AS (
  SELECT r1.listing_id, r1.id, r1.date, r1.reviewer_id, r1.reviewer_name, r1.comments, r1.review_scores_rating, CAST(length(r1.comments) AS INTEGER) AS review_length, CAST(year(r1.date) AS INTEGER) AS review_year, CAST(month(r1.date) AS INTEGER) AS review_month, CAST(quarter(r1.date) AS INTEGER) AS review_quarter, rc.reviews_by_reviewer FROM r1 LEFT JOIN rcount rc ON r1.reviewer_id = rc._rid
)
SELECT * FROM clean_r
