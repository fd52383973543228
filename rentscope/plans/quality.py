"""Data-quality, history and review-activity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions import first_of_month
from rentscope.operators import history, quality
from rentscope.operators.cleaning import clean_calendar
from rentscope.plans.delivery import Delivery
from rentscope.session import dataset_root
from rentscope.sources.sinks import read_if_exists, register_table
from rentscope.sources.store import TableStore


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return quality.orphan_rows(d.raw("listings", ordered=False), d.raw_calendar,
                               d.raw("reviews", ordered=False))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return quality.duplicate_keys(d.raw_listings, d.raw_reviews)


def calendar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw calendar rows: valid rows to the cleaned calendar, failing rows to quarantine.

    Both outputs are written (replacing earlier output); returns the
    quarantine table.
    """
    store = TableStore(spark, f"{dataset_root(spark, data_dir)}/ingest")
    valid, bad = quality.split_calendar(Delivery(spark, data_dir).raw_calendar)
    store.record({"calendar_valid": store.write("calendar_valid", clean_calendar(valid)),
                  "calendar_quarantine": store.write("calendar_quarantine", bad)})
    return store.table("calendar_quarantine")


def unparseable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Delivery(spark, data_dir)
    return quality.unparseable_prices(d.raw("listings", ordered=False), d.raw_calendar)


def upsert_listings(spark: SparkSession, raw_listings: DataFrame, path: str,
                    name: str = "current_listings") -> DataFrame:
    """Merge raw listing rows into the current-state table kept at ``path`` (latest scrape wins).

    The merged table is written beside the one it was read from, which stays until the new one is
    whole. Merging rows already merged changes nothing.
    """
    store = TableStore(spark, path)
    rows = history.with_upsert_order(raw_listings)
    if store.latest():
        rows = store.table("listings").unionByName(rows)
    version = store.write("listings", history.latest_per_id(rows))
    store.record({"listings": version})
    register_table(spark, name, store.folder(version))
    return store.read(version).drop(history.UPSERT_ORDER)


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery's scrapes into the current listings table."""
    path = f"{dataset_root(spark, data_dir)}/current/listings"
    return upsert_listings(spark, Delivery(spark, data_dir).raw_listings, path)


def record_listing_history(spark: SparkSession, raw_listings: DataFrame, path: str) -> DataFrame:
    """Append versions not yet recorded at ``path``; returns the history over all versions."""
    new = history.listing_versions(raw_listings)
    existing = read_if_exists(spark, path)
    if existing is not None:
        new = new.join(existing.select("id", "valid_from"), ["id", "valid_from"], "left_anti")
    new.write.mode("append").parquet(path)
    return history.listing_history(spark.read.parquet(path))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{dataset_root(spark, data_dir)}/history/listing_versions"
    return record_listing_history(spark, Delivery(spark, data_dir).raw_listings, path)


def review_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Delivery(spark, data_dir).reviews.where(F.col("date").isNotNull())
    return r.groupBy(first_of_month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.avg("review_length").alias("avg_review_length"),
        (F.count("review_scores_rating") / F.count(F.lit(1))).alias("rated_share"))


def top_reviewers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most active reviewers (ties by reviewer id)."""
    r = Delivery(spark, data_dir).reviews_of("listing_id", "reviewer_id", "date") \
        .where(F.col("reviewer_id").isNotNull())
    g = r.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    order = [F.col("reviews").desc(), F.col("reviewer_id").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "reviewer_id", "reviews", "listings", "first_date", "last_date")


def neighbourhood_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings seen in several scrapes per neighbourhood and how their prices moved."""
    return history.neighbourhood_price_changes(Delivery(spark, data_dir).raw_listings)
