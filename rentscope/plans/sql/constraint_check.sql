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
),
clean_l AS (
  SELECT id, scrape_id, last_scraped, name, description, host_id, host_name, host_since, host_is_superhost, neighbourhood_cleansed, latitude, longitude, property_type, room_type, accommodates, coalesce(bathrooms, 0.0) AS bathrooms, bathrooms_text, coalesce(bedrooms, 0.0) AS bedrooms, beds, amenities, price, minimum_nights, maximum_nights, availability_365, number_of_reviews, coalesce(review_scores_rating, 0.0) AS review_scores_rating, instant_bookable FROM priced_l WHERE price <= (SELECT price_cap FROM cap)
),
raw_r AS (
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
),
occ AS (
  SELECT listing_id, CAST(count_if(NOT coalesce(available = 't', false)) AS DOUBLE) / count(*) * 100 AS occupancy_rate, count(*) AS rows FROM calendar WHERE listing_id IS NOT NULL GROUP BY listing_id
),
scored0 AS (
  SELECT l.*, coalesce(o.occupancy_rate, 0.0) AS occupancy_rate FROM clean_l l LEFT JOIN occ o ON l.id = o.listing_id
),
scored1 AS (
  SELECT *, price * (occupancy_rate / 100) * 30 AS estimated_monthly_revenue, CAST(LEAST((CASE WHEN price BETWEEN 800 AND 2500 THEN 30 WHEN price >= 500 AND price < 800 THEN 20 WHEN price > 4000 THEN 5 ELSE 10 END) + (CASE WHEN occupancy_rate >= 70 THEN 40 WHEN occupancy_rate >= 50 THEN 30 WHEN occupancy_rate >= 40 THEN 15 ELSE 5 END) + (CASE WHEN review_scores_rating >= 4.8 THEN 20 WHEN review_scores_rating >= 4.5 THEN 15 WHEN review_scores_rating >= 4.0 THEN 10 ELSE 5 END) + (CASE WHEN availability_365 BETWEEN 100 AND 250 THEN 10 WHEN availability_365 < 100 THEN 5 ELSE 0 END), 100) AS BIGINT) AS investment_score FROM scored0
),
scored AS (
  SELECT *, CASE WHEN investment_score > 0 AND investment_score <= 40 THEN 'Poor' WHEN investment_score > 40 AND investment_score <= 60 THEN 'Fair' WHEN investment_score > 60 AND investment_score <= 80 THEN 'Good' WHEN investment_score > 80 AND investment_score <= 101 THEN 'Excellent' END AS investment_category FROM scored1
),
rstats AS (
  SELECT listing_id, count(*) AS total_review_count, avg(review_scores_rating) AS avg_review_rating FROM clean_r WHERE listing_id IS NOT NULL GROUP BY listing_id
),
span AS (
  SELECT min(date) AS first_date, max(date) AS last_date, CAST(date_diff('day', min(date), max(date)) AS INTEGER) AS span_days, greatest(date_diff('day', min(date), max(date)) / 30, 1.0) AS months_active FROM clean_r WHERE date IS NOT NULL
),
enriched AS (
  SELECT s.*, CAST(coalesce(rs.total_review_count, 0) AS BIGINT) AS total_review_count, rs.avg_review_rating AS avg_review_rating_from_reviews, round_even(coalesce(rs.total_review_count, 0) / coalesce((SELECT months_active FROM span), 1.0) * 100, 0) / 100 AS reviews_per_month FROM scored s LEFT JOIN rstats rs ON s.id = rs.listing_id
),
dim_n AS (
  SELECT CAST(row_number() OVER (ORDER BY neighbourhood_name) AS BIGINT) AS neighbourhood_id, neighbourhood_name FROM (SELECT DISTINCT neighbourhood_cleansed AS neighbourhood_name FROM enriched WHERE neighbourhood_cleansed IS NOT NULL)
),
dim_p AS (
  SELECT CAST(row_number() OVER (ORDER BY room_type) AS BIGINT) AS property_type_id, room_type, CASE WHEN room_type ILIKE '%entire%' THEN 'Entire Home' WHEN room_type ILIKE '%private%' THEN 'Private Room' WHEN room_type ILIKE '%shared%' THEN 'Shared Room' ELSE 'Other' END AS category, CAST(NULL AS INTEGER) AS typical_guests FROM (SELECT DISTINCT room_type FROM enriched WHERE room_type IS NOT NULL)
),
dim_g AS (
  SELECT CAST(grade_id AS BIGINT) AS grade_id, grade_name, CAST(score_min AS INTEGER) AS score_min, CAST(score_max AS INTEGER) AS score_max, recommendation FROM (VALUES (1, 'Excellent', 80, 100, 'Strong Buy - High ROI potential'), (2, 'Good', 60, 79, 'Buy - Solid investment'), (3, 'Fair', 40, 59, 'Consider - Review details'), (4, 'Poor', 0, 39, 'Avoid - Low potential')) AS g(grade_id, grade_name, score_min, score_max, recommendation)
),
fact AS (
  SELECT e.id AS listing_id, n.neighbourhood_id, p.property_type_id, CAST(CASE WHEN e.investment_score >= 80 THEN 1 WHEN e.investment_score >= 60 THEN 2 WHEN e.investment_score >= 40 THEN 3 ELSE 4 END AS BIGINT) AS grade_id, e.name, e.host_id, e.latitude, e.longitude, e.accommodates, e.bedrooms, e.bathrooms, e.price, e.minimum_nights, e.maximum_nights, e.number_of_reviews, e.review_scores_rating, e.availability_365, e.occupancy_rate, e.estimated_monthly_revenue, e.estimated_monthly_revenue * 12 AS estimated_annual_revenue, e.investment_score, e.total_review_count, e.reviews_per_month FROM enriched e LEFT JOIN dim_n n ON e.neighbourhood_cleansed = n.neighbourhood_name LEFT JOIN dim_p p ON e.room_type = p.room_type
)
SELECT 'dim_neighbourhood' AS table_name, 'id_unique' AS rule, count(neighbourhood_id) - count(DISTINCT neighbourhood_id) AS violations FROM dim_n
UNION ALL SELECT 'dim_neighbourhood', 'name_not_null', count_if(neighbourhood_name IS NULL) FROM dim_n
UNION ALL SELECT 'dim_neighbourhood', 'name_unique', count(neighbourhood_name) - count(DISTINCT neighbourhood_name) FROM dim_n
UNION ALL SELECT 'dim_neighbourhood', 'name_length', count_if(length(neighbourhood_name) > 200) FROM dim_n
UNION ALL SELECT 'dim_property_type' AS table_name, 'id_unique' AS rule, count(property_type_id) - count(DISTINCT property_type_id) AS violations FROM dim_p
UNION ALL SELECT 'dim_property_type', 'name_not_null', count_if(room_type IS NULL) FROM dim_p
UNION ALL SELECT 'dim_property_type', 'name_unique', count(room_type) - count(DISTINCT room_type) FROM dim_p
UNION ALL SELECT 'dim_property_type', 'name_length', count_if(length(room_type) > 50) FROM dim_p
UNION ALL SELECT 'dim_investment_grade' AS table_name, 'id_unique' AS rule, count(grade_id) - count(DISTINCT grade_id) AS violations FROM dim_g
UNION ALL SELECT 'dim_investment_grade', 'name_not_null', count_if(grade_name IS NULL) FROM dim_g
UNION ALL SELECT 'dim_investment_grade', 'name_unique', count(grade_name) - count(DISTINCT grade_name) FROM dim_g
UNION ALL SELECT 'dim_investment_grade', 'name_length', count_if(length(grade_name) > 20) FROM dim_g
UNION ALL SELECT 'fact_listings', 'listing_id_unique', count(listing_id) - count(DISTINCT listing_id) FROM fact
UNION ALL SELECT 'fact_listings', 'listing_id_int32', count_if(NOT listing_id BETWEEN -2147483648 AND 2147483647) FROM fact
UNION ALL SELECT 'fact_listings', 'host_id_int32', count_if(NOT host_id BETWEEN -2147483648 AND 2147483647) FROM fact
UNION ALL SELECT 'fact_listings', 'latitude_range', count_if(latitude IS NOT NULL AND TRY_CAST(latitude AS DECIMAL(10,8)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'longitude_range', count_if(longitude IS NOT NULL AND TRY_CAST(longitude AS DECIMAL(11,8)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'bathrooms_range', count_if(bathrooms IS NOT NULL AND TRY_CAST(bathrooms AS DECIMAL(3,1)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'price_range', count_if(price IS NOT NULL AND TRY_CAST(price AS DECIMAL(10,2)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'review_scores_rating_range', count_if(review_scores_rating IS NOT NULL AND TRY_CAST(review_scores_rating AS DECIMAL(3,2)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'occupancy_rate_range', count_if(occupancy_rate IS NOT NULL AND TRY_CAST(occupancy_rate AS DECIMAL(5,2)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'estimated_monthly_revenue_range', count_if(estimated_monthly_revenue IS NOT NULL AND TRY_CAST(estimated_monthly_revenue AS DECIMAL(12,2)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'estimated_annual_revenue_range', count_if(estimated_annual_revenue IS NOT NULL AND TRY_CAST(estimated_annual_revenue AS DECIMAL(12,2)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'investment_score_range', count_if(investment_score IS NOT NULL AND TRY_CAST(investment_score AS DECIMAL(5,2)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'reviews_per_month_range', count_if(reviews_per_month IS NOT NULL AND TRY_CAST(reviews_per_month AS DECIMAL(5,2)) IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'fk_neighbourhood', count(*) FROM fact WHERE neighbourhood_id IS NOT NULL AND neighbourhood_id NOT IN (SELECT neighbourhood_id FROM dim_n)
UNION ALL SELECT 'fact_listings', 'fk_property_type', count(*) FROM fact WHERE property_type_id IS NOT NULL AND property_type_id NOT IN (SELECT property_type_id FROM dim_p)
UNION ALL SELECT 'fact_listings', 'fk_grade', count(*) FROM fact WHERE grade_id IS NOT NULL AND grade_id NOT IN (SELECT grade_id FROM dim_g)
