"""Calendar analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import calendar as cal
from rentscope.plans.delivery import Delivery


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return cal.seasonality(d.calendar, d.enriched)


def monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.monthly_occupancy(Delivery(spark, data_dir).calendar)


def neighbourhood_monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return cal.neighbourhood_monthly_occupancy(d.calendar, d.enriched)


def daily_market_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return cal.daily_market_occupancy(d.calendar, d.reference("holidays"))


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return cal.holiday_uplift(d.calendar, d.reference("holidays"))


def weekend_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return cal.weekend_price_premium(d.calendar, d.enriched)


def calendar_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.calendar_price_profile(Delivery(spark, data_dir).calendar)


def availability_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return cal.availability_consistency(d.calendar, d.enriched)
