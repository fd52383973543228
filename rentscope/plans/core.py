"""Queries of the cleaning and enrichment step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import grade_id
from rentscope.operators import cleaning, metrics, quality, reports
from rentscope.plans import etl
from rentscope.plans.delivery import Delivery, conf_timestamp
from rentscope.session import dataset_root, written
from rentscope.sources.sinks import export_csv, read_csv_export
from rentscope.sources.store import TableStore
from rentscope.sources.tables import DELIVERY


def _written(spark: SparkSession, df: DataFrame, data_dir: str, name: str) -> DataFrame:
    return TableStore(spark, f"{dataset_root(spark, data_dir)}/cleaned-only").replace(name, df)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings, written as Parquet (replacing earlier output) and read back."""
    return _written(spark, Delivery(spark, data_dir).listings, data_dir, "listings")


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed calendar, written as Parquet (replacing earlier output) and read back."""
    return _written(spark, Delivery(spark, data_dir).calendar, data_dir, "calendar")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews, written as Parquet (replacing earlier output) and read back."""
    return _written(spark, Delivery(spark, data_dir).reviews, data_dir, "reviews")


def price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 99th-percentile price cap after deduplication and the rows it removes."""
    priced = cleaning.dedup_listings(Delivery(spark, data_dir).raw_listings)
    stats = cleaning.price_cap_stats(priced)
    deduplicated = priced.agg(F.count(F.lit(1))).scalar()
    kept = priced.where(F.col("price") <= stats.select("price_cap").scalar()).agg(F.count(F.lit(1))).scalar()
    return stats.select(deduplicated.alias("rows_deduplicated"), "priced_rows", "price_cap",
                        kept.alias("rows_kept"), (deduplicated - kept).alias("rows_removed"))


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy rate per calendar listing id."""
    return metrics.listing_occupancy(Delivery(spark, data_dir).raw_calendar)


def investment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy, revenue, score, category and grade of every cleaned listing."""
    s = Delivery(spark, data_dir).scored
    return s.select("id", "price", "occupancy_rate", "estimated_monthly_revenue", "investment_score",
                    "investment_category", grade_id("investment_score").alias("grade_id"))


def listing_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per listing from deduplicated reviews."""
    return metrics.listing_review_stats(
        Delivery(spark, data_dir).reviews_of("listing_id", "review_scores_rating"))


def review_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global review date range and the months-active divisor."""
    return metrics.review_span(Delivery(spark, data_dir).reviews_of("date"))


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw listings with input_order."""
    return etl.land_table(spark, data_dir, "listings")


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw reviews with input_order."""
    return etl.land_table(spark, data_dir, "reviews")


def rental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job and return the staged enriched listings."""
    return etl.run_rental_etl(spark, data_dir)


def csv_scrape_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job over a folder of gzip CSV files per table, as scrapes are published."""
    return etl.run_rental_etl(spark, data_dir, from_csv=True)


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched listings as CSV and return the files read back."""
    path = f"{dataset_root(spark, data_dir)}/export/listings_csv"
    schema = export_csv(Delivery(spark, data_dir).enriched, path)
    return read_csv_export(spark, path, schema)


def etl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-row run summary to a new folder and read it back.

    run_at comes from rentscope.run_at or the clock.
    """
    summary = reports.etl_run_summary(Delivery(spark, data_dir).enriched,
                                      conf_timestamp(spark, "rentscope.run_at"))
    return written(summary.coalesce(1), "etl-run-summary")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve audit figures of the cleaning step."""
    d = Delivery(spark, data_dir)
    return quality.cleaning_audit(d.raw_listings, d.raw_calendar, d.raw_reviews)


def listing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five raw listings rows in delivery order."""
    raw = Delivery(spark, data_dir).raw_listings
    return raw.orderBy(DELIVERY).limit(5).drop(DELIVERY)
