"""Queries over the text of guest comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import words
from rentscope.operators.cleaning import first_in_file_order
from rentscope.plans.delivery import Delivery
from rentscope.sources.tables import DELIVERY


def rating_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words in guest comments go with low or high star ratings."""
    raw = Delivery(spark, data_dir).raw_reviews
    # Words are taken before deduplication, so that they are what it shuffles, and not the comments.
    worded = raw.select("id", DELIVERY, "review_scores_rating", words.distinct_words(F.col("comments")).alias("words"))
    return words.rating_words(first_in_file_order(worded, "id"))
