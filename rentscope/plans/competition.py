"""Queries about a listing's competition and its calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import room_category
from rentscope.operators import nearby, official, stays
from rentscope.operators.cleaning import first_in_file_order
from rentscope.plans.delivery import Delivery


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest listings of the same room category and bedrooms for every scored listing."""
    scored = Delivery(spark, data_dir).scored
    return nearby.comparable_listings(scored.withColumn(
        "group", F.struct(F.coalesce(room_category("room_type"), F.lit("Other")).alias("category"), "bedrooms")))


def unbookable_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open nights that no guest can book, because the gap is shorter than every minimum stay in it."""
    return stays.unbookable_gaps(Delivery(spark, data_dir).calendar)


def official_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The official neighbourhood of every listing, whatever the spelling, by location where need be."""
    delivery = Delivery(spark, data_dir)
    return official.official_neighbourhoods(first_in_file_order(delivery.raw_listings, "id"),
                                            delivery.reference("neighbourhoods"))
