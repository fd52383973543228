"""Market reports over the enriched listings and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import reports
from rentscope.plans.delivery import Delivery


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_neighbourhoods(Delivery(spark, data_dir).enriched)


def market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_metrics(Delivery(spark, data_dir).enriched)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grade_distribution(Delivery(spark, data_dir).enriched)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_kpis(Delivery(spark, data_dir).fact)


def grade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return reports.grade_share(d.fact, d.dim_grade)


def price_occupancy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_occupancy_curve(Delivery(spark, data_dir).fact)


def room_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return reports.room_type_performance(d.fact, d.dim_property_type)


def neighbourhood_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return reports.neighbourhood_vs_market(d.fact, d.dim_neighbourhood)


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.host_portfolio(Delivery(spark, data_dir).enriched)


def top_investments_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_investments_by_neighbourhood(Delivery(spark, data_dir).enriched)


def neighbourhood_grade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return reports.neighbourhood_grade_matrix(d.fact, d.dim_neighbourhood, d.dim_grade)


def segment_room_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return reports.segment_room_matrix(d.fact, d.dim_property_type)


def listing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return reports.listing_density(d.enriched, d.reference("neighbourhoods"))


def superhost_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.superhost_performance(Delivery(spark, data_dir).enriched)


def amenity_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amenity_revenue(Delivery(spark, data_dir).enriched)


def score_factor_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_factor_breakdown(Delivery(spark, data_dir).scored)


def listing_review_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return reports.listing_review_recency(d.enriched, d.reviews_of("listing_id", "date"))


def review_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.review_count_consistency(Delivery(spark, data_dir).enriched)


def minimum_stay_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.minimum_stay_performance(Delivery(spark, data_dir).enriched)


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return reports.review_velocity(d.enriched, d.reviews_of("listing_id", "date"))
