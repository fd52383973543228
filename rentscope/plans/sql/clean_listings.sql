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
)
SELECT * FROM clean_l
