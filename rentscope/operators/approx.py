"""Approximate statistics for very large deliveries.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``)
and distinct counts HyperLogLog sketches (``hll_sketch_agg``); both combine
map-side with memory bounded by the accuracy, not by the rows. A sketch of few
values stays small, so millions of groups do not each take a full one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import rules as R

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog distinct count.
DISTINCT_RSD = 0.01


def approx_price_cap(priced: DataFrame, quantile: float = R.PRICE_CAP_QUANTILE,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate price cap (a delivered price) and the rows at or below it."""
    stats = priced.agg(F.count("price").alias("priced_rows"),
                       F.percentile_approx("price", quantile, accuracy).alias("price_cap"))
    cap = stats.select("price_cap").scalar()
    kept = priced.where(F.col("price") <= cap).agg(F.count(F.lit(1))).scalar()
    return stats.select(F.col("priced_rows").cast("bigint"), F.col("price_cap").cast("double"),
                        kept.alias("rows_kept"))


def approx_neighbourhood_price_quantiles(clean_listings: DataFrame,
                                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile price per neighbourhood."""
    g = (clean_listings.where(F.col("neighbourhood_cleansed").isNotNull())
         .groupBy("neighbourhood_cleansed")
         .agg(F.count(F.lit(1)).alias("listings"),
              F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q")))
    return g.select("neighbourhood_cleansed", "listings",
                    F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p90_price"))


def approx_distinct_reviewers(clean_reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact reviews and approximate distinct reviewers per listing."""
    # A sketch of 2 ** n registers is off by 1.04 / sqrt(2 ** n).
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return (clean_reviews.where(F.col("listing_id").isNotNull())
            .groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_id", registers)).alias("distinct_reviewers")))
