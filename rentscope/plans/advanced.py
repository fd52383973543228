"""Approximate statistics, the reviewer graph and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import approx, cleaning, graph, models
from rentscope.plans.delivery import Delivery


def approx_price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_cap(cleaning.dedup_listings(Delivery(spark, data_dir).raw_listings))


def approx_neighbourhood_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_neighbourhood_price_quantiles(Delivery(spark, data_dir).listings)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_reviewers(
        Delivery(spark, data_dir).reviews_of("listing_id", "reviewer_id"))


def reviewer_listing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.listing_components(Delivery(spark, data_dir).reviews_of("listing_id", "reviewer_id"))


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.geo_clusters(Delivery(spark, data_dir).enriched)


def occupancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.occupancy_model(Delivery(spark, data_dir).enriched)


def price_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return models.price_recommendation(d.enriched, d.calendar)


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.review_rating_model(Delivery(spark, data_dir).reviews)
