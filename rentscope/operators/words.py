"""Words of guest comments and the ratings that go with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = "<[^>]*>"
WORD = r"[\p{L}\p{M}]+"


def distinct_words(text: Column) -> Column:
    """The different words of a text in lower case; tags, digits, punctuation and emoji separate words."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.regexp_replace(text, TAG, " ")), F.lit(WORD), F.lit(0)))


def rating_words(reviews: DataFrame) -> DataFrame:
    """Reviews and mean rating per word, and its gap to the mean of all reviews.

    ``reviews`` has ``words`` (the different words of the comment) and review_scores_rating, one row
    per review; rows without either are left out. Counts are summed before the shuffle, so a common
    word takes no more room than a rare one.
    """
    rated = reviews.where(F.col("words").isNotNull() & F.col("review_scores_rating").isNotNull())
    overall = rated.agg(F.avg("review_scores_rating")).scalar()
    return (rated.select("review_scores_rating", F.explode("words").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_scores_rating").alias("avg_rating"))
            .withColumn("rating_gap", F.col("avg_rating") - overall))
