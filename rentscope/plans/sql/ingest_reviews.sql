SELECT listing_id, id, date, reviewer_id, reviewer_name, comments, review_scores_rating, CAST(row_number() OVER () - 1 AS BIGINT) AS input_order FROM reviews
