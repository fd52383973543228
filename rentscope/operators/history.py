"""Current-state and historical views of listings across scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import parse_date, parse_money
from rentscope.sources.tables import DELIVERY

UPSERT_ORDER = "_upsert_order"


def with_upsert_order(raw_listings: DataFrame) -> DataFrame:
    """Attach the ordering key of the latest-wins rule: (scrape date, delivery position)."""
    return raw_listings.withColumn(UPSERT_ORDER, F.struct(
        parse_date("last_scraped").alias("scrape"), F.col(DELIVERY).alias("delivery"))).drop(DELIVERY)


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the latest scrape, and within it the last row in file order.

    ``rows`` must carry the ordering key column; the choice is a max_by
    aggregate, so merging the same rows again or in another order gives the
    same table.
    """
    others = [c for c in rows.columns if c not in ("id", UPSERT_ORDER)]
    picked = rows.groupBy("id").agg(
        F.max_by(F.struct(*others), F.col(UPSERT_ORDER)).alias("_row"),
        F.max(UPSERT_ORDER).alias(UPSERT_ORDER))
    return picked.select("id", *[F.col(f"_row.`{c}`").alias(c) for c in others], UPSERT_ORDER)


def listing_versions(raw_listings: DataFrame) -> DataFrame:
    """One version per (id, last_scraped): the last row in file order with that pair."""
    keys = ["id", "last_scraped"]
    cols = ["price", "availability_365", "review_scores_rating"]
    picked = raw_listings.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col(DELIVERY)).alias("_v"))
    return picked.select("id", parse_date("last_scraped").alias("valid_from"),
                         *[F.col(f"_v.{c}").alias(c) for c in cols])


def listing_history(versions: DataFrame) -> DataFrame:
    """Validity ranges and price changes over the versions of each listing.

    The window is partitioned by listing id and only sees that listing's few
    versions (one per scrape).
    """
    w = Window.partitionBy("id").orderBy("valid_from")
    prev_price = F.lag("price").over(w)
    first = F.row_number().over(w) == 1
    valid_to = F.lead("valid_from").over(w)
    return versions.select(
        "id", "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
        "price", "availability_365", "review_scores_rating",
        F.when(~first, ~F.col("price").eqNullSafe(prev_price)).alias("price_changed"))


def neighbourhood_price_changes(raw_listings: DataFrame) -> DataFrame:
    """Per neighbourhood: listings seen in several scrapes and how their prices moved.

    Each listing's first and latest scrape version (last row in file order
    per scrape) are compared: ``changed`` counts listings whose parsed price
    differs (NULL-safe), ``avg_change_pct`` is the mean of
    100 * (latest / first - 1) over listings with both prices and a non-zero
    first price. The neighbourhood is the latest version's exact text.
    """
    keys = ["id", "last_scraped"]
    cols = ["price", "neighbourhood_cleansed"]
    versions = raw_listings.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(DELIVERY)).alias("_v")).select(
        "id", parse_date("last_scraped").alias("_scrape"),
        parse_money(F.col("_v.price")).alias("_price"), F.col("_v.neighbourhood_cleansed").alias("_hood"))
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_price", "_scrape").alias("_first"),
        F.max_by("_price", "_scrape").alias("_last"),
        F.max_by("_hood", "_scrape").alias("neighbourhood_cleansed"))
    moved = per_id.where((F.col("_n") > 1) & F.col("neighbourhood_cleansed").isNotNull())
    change = F.when(F.col("_first") != 0, 100 * (F.col("_last") / F.col("_first") - 1))
    return moved.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(~F.col("_first").eqNullSafe(F.col("_last"))).alias("changed"),
        F.avg(change).alias("avg_change_pct"))
