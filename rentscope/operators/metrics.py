"""Occupancy, revenue, investment score and review metrics per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import rules as R
from rentscope.functions import half_even, investment_category, investment_score

ENRICHED_EXTRA = (
    "occupancy_rate", "estimated_monthly_revenue", "investment_score", "investment_category",
    "total_review_count", "avg_review_rating_from_reviews", "reviews_per_month",
)


def occupied(available: str = "available"):
    """A calendar row is occupied unless ``available`` is exactly 't' (NULL counts as occupied)."""
    return ~F.col(available).eqNullSafe("t")


def listing_occupancy(calendar: DataFrame, with_rows: bool = False) -> DataFrame:
    """Per listing_id: percentage of its calendar rows that are not available.

    Every row counts, repeats and undated rows included. A hot listing is
    combined map-side by the aggregate, so it does not skew one task.
    """
    agg = (calendar.where(F.col("listing_id").isNotNull())
           .groupBy("listing_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(occupied()).alias("_occupied")))
    out = agg.select(
        "listing_id",
        (F.col("_occupied").cast("double") / F.col("rows") * 100).alias("occupancy_rate"),
        "rows")
    return out if with_rows else out.drop("rows")


def score_listings(listings: DataFrame, occupancy: DataFrame,
                   rules: R.ScoreRules = R.DEFAULT_RULES) -> DataFrame:
    """Attach occupancy (0 without calendar), monthly revenue, score and category."""
    occ = occupancy.select(F.col("listing_id").alias("_occ_id"),
                           F.col("occupancy_rate").alias("_occ"))
    base = listings.drop(*[c for c in ENRICHED_EXTRA if c in listings.columns])
    joined = base.join(occ, F.col("id") == F.col("_occ_id"), "left")
    occ_rate = F.coalesce(F.col("_occ"), F.lit(0.0))
    score = investment_score("price", "occupancy_rate", "review_scores_rating",
                             "availability_365", rules)
    return (joined
            .withColumn("occupancy_rate", occ_rate)
            .withColumn("estimated_monthly_revenue",
                        F.col("price") * (F.col("occupancy_rate") / 100) * R.DAYS_PER_MONTH)
            .withColumn("investment_score", score)
            .withColumn("investment_category", investment_category("investment_score"))
            .drop("_occ_id", "_occ"))


def listing_review_stats(reviews: DataFrame) -> DataFrame:
    """Per listing_id: review count and mean non-NULL review rating."""
    rating = (F.avg("review_scores_rating") if "review_scores_rating" in reviews.columns
              else F.lit(None).cast("double"))
    return (reviews.where(F.col("listing_id").isNotNull())
            .groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("total_review_count"),
                 rating.alias("avg_review_rating")))


def review_span(reviews: DataFrame) -> DataFrame:
    """One row: first and last review date, whole days between, months-active divisor."""
    span = (reviews.where(F.col("date").isNotNull())
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    days = F.datediff("last_date", "first_date").cast("int")
    return span.select(
        "first_date", "last_date", days.alias("span_days"),
        F.greatest(days / F.lit(float(R.DAYS_PER_MONTH)), F.lit(1.0)).alias("months_active"))


def attach_review_metrics(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add review count, mean review rating and reviews per month.

    Reviews per month divides by one global months-active figure over all
    cleaned reviews (a scalar subquery), rounded half to even to 2 places.
    Listings without reviews get count 0.
    """
    stats = listing_review_stats(reviews).select(
        F.col("listing_id").alias("_rid"), F.col("total_review_count").alias("_cnt"),
        F.col("avg_review_rating").alias("_avg"))
    months = F.coalesce(review_span(reviews).select("months_active").scalar(), F.lit(1.0))
    joined = scored.join(stats, F.col("id") == F.col("_rid"), "left")
    return (joined
            .withColumn("total_review_count", F.coalesce(F.col("_cnt"), F.lit(0)).cast("bigint"))
            .withColumn("avg_review_rating_from_reviews", F.col("_avg"))
            .withColumn("reviews_per_month", half_even(F.col("total_review_count") / months, 2))
            .drop("_rid", "_cnt", "_avg"))


def enrich_listings(clean_listings: DataFrame, clean_calendar: DataFrame,
                    clean_reviews: DataFrame, rules: R.ScoreRules = R.DEFAULT_RULES) -> DataFrame:
    """The enriched listings of the batch job: scored listings plus review metrics."""
    scored = score_listings(clean_listings, listing_occupancy(clean_calendar), rules)
    return attach_review_metrics(scored, clean_reviews)
