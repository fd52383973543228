WITH raw_l AS (
  SELECT *, row_number() OVER () - 1 AS _pos FROM listings
)
SELECT id, scrape_id, last_scraped, name, description, host_id, host_name, host_since, host_is_superhost, neighbourhood_cleansed, latitude, longitude, property_type, room_type, accommodates, bathrooms, bathrooms_text, bedrooms, beds, amenities, price, minimum_nights, maximum_nights, availability_365, number_of_reviews, review_scores_rating, instant_bookable
FROM raw_l QUALIFY row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_scraped AS DATE) END DESC, _pos DESC) = 1
