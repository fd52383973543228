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
)
SELECT id, price, occupancy_rate, estimated_monthly_revenue, investment_score, investment_category, CAST(CASE WHEN investment_score >= 80 THEN 1 WHEN investment_score >= 60 THEN 2 WHEN investment_score >= 40 THEN 3 ELSE 4 END AS BIGINT) AS grade_id FROM scored
