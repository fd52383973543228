"""Runs of open nights in the calendar and the stays that fit into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_nights(calendar: DataFrame) -> DataFrame:
    """One row per listing and dated night of a cleaned calendar.

    ``is_open``: any of its rows is available. ``minimum`` (1 without one) and ``price`` are the
    smallest over those rows. Repeated rows, and the many units behind one listing id, are merged
    before the shuffle.
    """
    is_open = F.col("is_available")
    return calendar.where(F.col("date").isNotNull()).groupBy("listing_id", "date").agg(
        F.max("is_available").alias("is_open"),
        F.coalesce(F.min(F.when(is_open, F.col("minimum_nights"))), F.lit(1)).alias("minimum"),
        F.min(F.when(is_open, F.col("price"))).alias("price"))


def unbookable_gaps(calendar: DataFrame) -> DataFrame:
    """Gaps of open nights in which no stay can start, because every minimum stay is too long.

    A gap is a longest run of consecutive open nights. Gaps that reach the listing's last calendar
    date are left out, as they may go on. A listing has one row per night here, so the windows over
    a listing see as many rows as its calendar has days.
    """
    nights = open_nights(calendar)
    of_listing = Window.partitionBy("listing_id")
    in_order = of_listing.orderBy("date")
    # Consecutive nights of one kind share the day they would have started from night number 0.
    nights = nights.withColumn("last_date", F.max("date").over(of_listing)).where("is_open").withColumn(
        "gap", F.date_sub("date", F.row_number().over(in_order)))
    in_gap = Window.partitionBy("listing_id", "gap")
    left = F.datediff(F.max("date").over(in_gap), "date") + 1
    return nights.withColumn("bookable", F.col("minimum") <= left).groupBy("listing_id", "gap").agg(
        F.min("date").alias("gap_start"), F.max("date").alias("gap_end"), F.count(F.lit(1)).alias("nights"),
        F.min("minimum").alias("shortest_minimum"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("open_value"),
        F.max("bookable").alias("bookable"), F.max("last_date").alias("last_date"),
    ).where(~F.col("bookable") & (F.col("gap_end") < F.col("last_date"))).drop("gap", "bookable", "last_date")
