"""Declared types of the raw deliveries.

Raw tables are bound to these types by column name, never by position.
Columns not declared here pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

LISTINGS_COLUMNS = (
    ("id", T.LongType()),
    ("scrape_id", T.LongType()),
    ("last_scraped", T.StringType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("host_id", T.LongType()),
    ("host_name", T.StringType()),
    ("host_since", T.StringType()),
    ("host_is_superhost", T.StringType()),
    ("neighbourhood_cleansed", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("property_type", T.StringType()),
    ("room_type", T.StringType()),
    ("accommodates", T.LongType()),
    ("bathrooms", T.DoubleType()),
    ("bathrooms_text", T.StringType()),
    ("bedrooms", T.DoubleType()),
    ("beds", T.DoubleType()),
    ("amenities", T.ArrayType(T.StringType())),
    ("price", T.StringType()),
    ("minimum_nights", T.LongType()),
    ("maximum_nights", T.LongType()),
    ("availability_365", T.LongType()),
    ("number_of_reviews", T.LongType()),
    ("review_scores_rating", T.DoubleType()),
    ("instant_bookable", T.StringType()),
)
LISTINGS_REQUIRED = (
    "id", "price", "review_scores_rating", "availability_365",
    "neighbourhood_cleansed", "room_type",
)

CALENDAR_COLUMNS = (
    ("listing_id", T.LongType()),
    ("date", T.StringType()),
    ("available", T.StringType()),
    ("price", T.StringType()),
    ("adjusted_price", T.StringType()),
    ("minimum_nights", T.LongType()),
    ("maximum_nights", T.LongType()),
)
CALENDAR_REQUIRED = ("listing_id", "available")

PAST_CALENDAR_COLUMNS = (
    ("listing_id", T.LongType()),
    ("date", T.StringType()),
    ("available", T.StringType()),
)
PAST_CALENDAR_REQUIRED = ("listing_id", "date", "available")

REVIEWS_COLUMNS = (
    ("listing_id", T.LongType()),
    ("id", T.LongType()),
    ("date", T.StringType()),
    ("reviewer_id", T.LongType()),
    ("reviewer_name", T.StringType()),
    ("comments", T.StringType()),
    ("review_scores_rating", T.DoubleType()),
)
REVIEWS_REQUIRED = ("listing_id", "date")

NEIGHBOURHOODS_COLUMNS = (
    ("neighbourhood", T.StringType()),
    ("neighbourhood_group", T.StringType()),
    ("area_km2", T.DoubleType()),
)
NEIGHBOURHOODS_REQUIRED = ("neighbourhood", "area_km2")

HOLIDAYS_COLUMNS = (
    ("date", T.StringType()),
    ("name", T.StringType()),
    ("kind", T.StringType()),
)
HOLIDAYS_REQUIRED = ("date",)

TABLES = {
    "listings": (LISTINGS_COLUMNS, LISTINGS_REQUIRED),
    "calendar": (CALENDAR_COLUMNS, CALENDAR_REQUIRED),
    "past_calendar": (PAST_CALENDAR_COLUMNS, PAST_CALENDAR_REQUIRED),
    "reviews": (REVIEWS_COLUMNS, REVIEWS_REQUIRED),
    "neighbourhoods": (NEIGHBOURHOODS_COLUMNS, NEIGHBOURHOODS_REQUIRED),
    "holidays": (HOLIDAYS_COLUMNS, HOLIDAYS_REQUIRED),
}


def struct_type(name: str) -> T.StructType:
    """The declared StructType of a raw table."""
    columns, _ = TABLES[name]
    return T.StructType([T.StructField(c, t, True) for c, t in columns])
