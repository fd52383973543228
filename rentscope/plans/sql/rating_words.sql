WITH numbered AS (
  SELECT *, row_number() OVER () AS place FROM reviews
), rated AS (
  SELECT comments, review_scores_rating AS rating
  FROM (SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1)
  WHERE comments IS NOT NULL AND review_scores_rating IS NOT NULL
), said AS (
  SELECT rating, unnest(list_distinct(regexp_extract_all(lower(regexp_replace(comments, '<[^>]*>', ' ', 'g')), '[\p{L}\p{M}]+'))) AS word
  FROM rated
)
SELECT word, count(*) AS reviews, avg(rating) AS avg_rating, avg(rating) - (SELECT avg(rating) FROM rated) AS rating_gap
FROM said GROUP BY word
