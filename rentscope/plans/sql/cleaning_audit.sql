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
)
SELECT * FROM (VALUES
  ('listings', 'rows_in', CAST((SELECT count(*) FROM listings) AS DOUBLE)),
  ('listings', 'duplicates_removed', CAST((SELECT count(*) - count(DISTINCT id) FROM listings) AS DOUBLE)),
  ('listings', 'price_cap', (SELECT price_cap FROM cap)),
  ('listings', 'cap_removed', CAST((SELECT count(*) FROM priced_l) - (SELECT count(*) FROM clean_l) AS DOUBLE)),
  ('listings', 'ratings_filled', CAST((SELECT count(*) FROM priced_l WHERE price <= (SELECT price_cap FROM cap) AND review_scores_rating IS NULL) AS DOUBLE)),
  ('listings', 'rows_out', CAST((SELECT count(*) FROM clean_l) AS DOUBLE)),
  ('listings', 'with_calendar', CAST((SELECT count(*) FROM clean_l WHERE id IN (SELECT listing_id FROM calendar)) AS DOUBLE)),
  ('calendar', 'rows_in', CAST((SELECT count(*) FROM calendar) AS DOUBLE)),
  ('calendar', 'rows_out', CAST((SELECT count(*) FROM calendar) AS DOUBLE)),
  ('reviews', 'rows_in', CAST((SELECT count(*) FROM reviews) AS DOUBLE)),
  ('reviews', 'duplicates_removed', CAST((SELECT count(*) - count(DISTINCT id) FROM reviews) AS DOUBLE)),
  ('reviews', 'rows_out', CAST((SELECT count(*) FROM dedup_r) AS DOUBLE))
) AS a(table_name, metric, value)
