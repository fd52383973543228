"""Streaming queries run to completion over a delivery folder.

Each run continues from its checkpoint under the dataset's output folder:
files already processed are not read again, so the results equal a single
batch run however the files were split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.session import dataset_root
from rentscope.streaming import jobs


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/streams/{name}"


def stream_listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.listing_occupancy_stream(spark, data_dir, _out(spark, data_dir, "listing_occupancy"))


def stream_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_occupancy_stream(spark, data_dir, _out(spark, data_dir, "daily_occupancy"))


def stream_review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.review_ingest_stream(spark, data_dir, _out(spark, data_dir, "review_ingest"))
    return jobs.staged_reviews(spark, paths)


def stream_review_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.review_ingest_stream(spark, data_dir, _out(spark, data_dir, "review_ingest"))
    return jobs.review_monthly_counts(spark, paths)
