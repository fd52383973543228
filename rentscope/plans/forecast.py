"""Queries over the archived calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import forecast
from rentscope.plans.delivery import Delivery


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy of every archived listing in the coming twelve months, with a backtest of the last twelve."""
    delivery = Delivery(spark, data_dir)
    return forecast.occupancy_forecast(delivery.raw("past_calendar", ordered=False), delivery.reference("holidays"))
