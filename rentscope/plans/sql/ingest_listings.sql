SELECT id, scrape_id, last_scraped, name, description, host_id, host_name, host_since, host_is_superhost, neighbourhood_cleansed, latitude, longitude, property_type, room_type, accommodates, bathrooms, bathrooms_text, bedrooms, beds, amenities, price, minimum_nights, maximum_nights, availability_365, number_of_reviews, review_scores_rating, instant_bookable, CAST(row_number() OVER () - 1 AS BIGINT) AS input_order FROM listings
