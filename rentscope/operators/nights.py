"""The fact table at nightly grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fact_listing_nights(calendar: DataFrame, fact_listings: DataFrame) -> DataFrame:
    """Units, occupied units, mean price and occupied revenue per listing and dated night.

    Every calendar row is one unit, repeats included. Dimension keys are those of the listing in
    ``fact_listings``, NULL for ids it lacks. The calendar is summed before the join.
    """
    taken = ~F.col("is_available")
    nights = calendar.where(F.col("date").isNotNull()).groupBy("listing_id", F.col("date").alias("date_id")).agg(
        F.count(F.lit(1)).alias("units"), F.count_if(taken).alias("occupied_units"), F.avg("price").alias("avg_price"),
        F.coalesce(F.sum(F.when(taken, F.col("price"))), F.lit(0.0)).alias("occupied_revenue"))
    keys = fact_listings.select("listing_id", "neighbourhood_id", "property_type_id")
    return nights.join(keys, "listing_id", "left").select(
        "listing_id", "date_id", "neighbourhood_id", "property_type_id", "units", "occupied_units", "avg_price",
        "occupied_revenue")


def nights_without_date(nights: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Nights whose date the date dimension lacks: none in a sound warehouse."""
    return nights.join(dim_date.select("date_id"), "date_id", "left_anti")
