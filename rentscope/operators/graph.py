"""Connected components of listings that share reviewers.

Each reviewer's listings are linked to the smallest of them, which keeps the
same components with one link per (listing, reviewer) pair, however prolific
the reviewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.components import connected_components
from rentscope.session import written


def bipartite_edges(clean_reviews: DataFrame) -> DataFrame:
    """Distinct (listing_id, reviewer_id) pairs with a non-NULL reviewer."""
    return (clean_reviews.where(F.col("reviewer_id").isNotNull() & F.col("listing_id").isNotNull())
            .select("listing_id", "reviewer_id").distinct())


def listing_components(clean_reviews: DataFrame) -> DataFrame:
    """component_id (smallest listing id of the component) and its size per listing."""
    pairs = written(bipartite_edges(clean_reviews), "reviewer-listings")
    first = written(pairs.groupBy("reviewer_id").agg(F.min("listing_id").alias("first_listing")),
                    "reviewer-first")
    labels = connected_components(pairs.join(first, "reviewer_id"), "listing_id", "first_listing")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_listings"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("listing_id"), F.col("component").alias("component_id"), "component_listings")
