"""One delivery folder and the DataFrames derived from it, built lazily once per query."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import cleaning, metrics, warehouse
from rentscope.sources.tables import DELIVERY, read_raw, read_reference


def conf_timestamp(spark: SparkSession, key: str) -> Column:
    """A timestamp from session setting ``key``, else the current time."""
    value = spark.conf.get(key, None)
    return F.lit(value).cast("timestamp") if value else F.current_timestamp()


class Delivery:
    """Raw, cleaned, enriched and star-schema DataFrames of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def raw(self, table: str, ordered: bool = True) -> DataFrame:
        return read_raw(self.spark, self.data_dir, table, ordered)

    def reference(self, table: str) -> DataFrame:
        return read_reference(self.spark, self.data_dir, table)

    @cached_property
    def raw_listings(self) -> DataFrame:
        return self.raw("listings")

    @cached_property
    def raw_calendar(self) -> DataFrame:
        return self.raw("calendar", ordered=False)

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return self.raw("reviews")

    @cached_property
    def listings(self) -> DataFrame:
        return cleaning.clean_listings(self.raw_listings)

    @cached_property
    def calendar(self) -> DataFrame:
        return cleaning.clean_calendar(self.raw_calendar)

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw_reviews)

    def reviews_of(self, *columns: str) -> DataFrame:
        """Cleaned reviews restricted to ``columns`` (plus id), deduplicated on that projection."""
        raw = self.raw_reviews
        keep = [c for c in raw.columns if c in {"id", DELIVERY, *columns}]
        return cleaning.clean_reviews(raw.select(*keep))

    @cached_property
    def occupancy(self) -> DataFrame:
        return metrics.listing_occupancy(self.raw_calendar)

    @cached_property
    def scored(self) -> DataFrame:
        return metrics.score_listings(self.listings, self.occupancy)

    @cached_property
    def enriched(self) -> DataFrame:
        reviews = self.reviews_of("listing_id", "date", "review_scores_rating")
        return metrics.attach_review_metrics(self.scored, reviews)

    @cached_property
    def dim_neighbourhood(self) -> DataFrame:
        return warehouse.dim_neighbourhood_members(
            self.enriched, None, conf_timestamp(self.spark, "rentscope.load_time"))

    @cached_property
    def dim_property_type(self) -> DataFrame:
        return warehouse.dim_property_type_members(self.enriched, None)

    @cached_property
    def dim_grade(self) -> DataFrame:
        return warehouse.dim_investment_grade(self.spark)

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_listings(self.enriched, self.dim_neighbourhood, self.dim_property_type)
