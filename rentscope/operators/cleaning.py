"""Cleaning of the three raw deliveries.

Deduplication keeps the first delivered row per key: the smallest
``_delivery`` per key (a ``min`` aggregate that combines map-side), then a
semi join of the rows on (key, position). Unlike a window, no key is ever
gathered in one task, and only the columns a query needs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope import rules as R
from rentscope.functions import parse_date, parse_money
from rentscope.sources.tables import DELIVERY

LISTING_FILLS = {"review_scores_rating": 0.0, "bedrooms": 0.0, "bathrooms": 0.0}


def first_in_file_order(df: DataFrame, key: str, order: str = DELIVERY) -> DataFrame:
    """One row per ``key``: the row that comes first in ``order``. NULL keys form one group.

    The first position per key is a small map-side combined ``min``; the
    rows are then kept by a semi join on (key, position). The semi join
    lets Catalyst prune every column a query does not use down to the scan,
    and because positions are unique, a key with very many rows spreads
    over many join partitions instead of one.
    """
    firsts = (df.groupBy(F.col(key).alias("_k"))
              .agg(F.min(order).alias("_first")))
    matched = (F.col(key).eqNullSafe(F.col("_k"))) & (F.col(order) == F.col("_first"))
    return df.join(firsts, matched, "left_semi")


def last_in_file_order(df: DataFrame, key: str, order: str = DELIVERY) -> DataFrame:
    """One row per ``key``: the row that comes last in ``order``, kept like ``first_in_file_order``."""
    lasts = df.groupBy(F.col(key).alias("_k")).agg(F.max(order).alias("_last"))
    matched = (F.col(key).eqNullSafe(F.col("_k"))) & (F.col(order) == F.col("_last"))
    return df.join(lasts, matched, "left_semi")


def dedup_listings(raw: DataFrame) -> DataFrame:
    """First delivered row per listing id, with the price parsed to a double."""
    return first_in_file_order(raw, "id").withColumn("price", parse_money("price"))


# Price ranges of the exact cap's running count: floor(asinh(price) * this). asinh is monotone,
# defined for zero and negative prices and near log(2 * price) for money, so a range spans a
# factor of about 1.28 in price; over the whole double range there are under 6,000 ranges.
CAP_BUCKETS_PER_UNIT = 4


def price_cap_stats(priced: DataFrame, quantile: float = R.PRICE_CAP_QUANTILE) -> DataFrame:
    """One row: ``priced_rows`` and the exact ``price_cap`` quantile of non-NULL prices.

    Linear interpolation on sorted prices v0..v(n-1): h = q(n-1),
    cap = v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]).

    Prices are counted per distinct value (map-side combined), then split
    into ordered ranges of asinh(price); each range computes its running
    count in its own task, offset by the counts of the ranges before it (a
    table of at most a few thousand rows, broadcast). The result is exact;
    the ranges only spread the work.
    """
    counts = (priced.where(F.col("price").isNotNull())
              .groupBy("price").agg(F.count(F.lit(1)).alias("n")))
    # Ranges come from |price| (where each step of asinh is monotone) and are mirrored below
    # zero for negative prices, so a larger price never falls into an earlier range.
    magnitude = F.floor(F.asinh(F.abs(F.col("price"))) * CAP_BUCKETS_PER_UNIT)
    bucket = F.when(F.col("price") < 0, -magnitude - 1).otherwise(magnitude)
    counted = counts.withColumn("bucket", bucket)
    per_bucket = counted.groupBy("bucket").agg(F.sum("n").alias("bn"))
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("bn").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"),
        F.sum("bn").over(Window.partitionBy()).alias("total"))
    in_bucket = Window.partitionBy("bucket").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    upto = (counted.join(F.broadcast(offsets), "bucket")
            .select("price", "total", (F.col("before") + F.sum("n").over(in_bucket)).alias("upto")))
    h = F.lit(quantile) * (F.col("total") - 1)
    k = F.floor(h)
    picked = upto.agg(
        F.max("total").alias("total"),
        F.max(h).alias("h"),
        F.max(k).alias("k"),
        F.min(F.when(F.col("upto") > k, F.col("price"))).alias("lo"),
        F.min(F.when(F.col("upto") > k + 1, F.col("price"))).alias("hi"))
    cap = F.when(F.col("h") == F.col("k"), F.col("lo")).otherwise(
        F.col("lo") + (F.col("h") - F.col("k")) * (F.col("hi") - F.col("lo")))
    return picked.select(F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("priced_rows"),
                         cap.cast("double").alias("price_cap"))


def fill_listing_defaults(df: DataFrame) -> DataFrame:
    """Missing rating, bedrooms and bathrooms become 0 (only columns present)."""
    fills = {c: v for c, v in LISTING_FILLS.items() if c in df.columns}
    return df.fillna(fills) if fills else df


def clean_listings(raw: DataFrame, quantile: float = R.PRICE_CAP_QUANTILE) -> DataFrame:
    """Deduplicate, parse prices, drop rows above the price cap, fill defaults.

    Rows with a NULL price are dropped by the cap; zero and negative prices
    stay. The cap is a one-value scalar subquery, not a join.
    """
    return trim_listings(dedup_listings(raw), quantile).drop(DELIVERY)


def trim_listings(priced: DataFrame, quantile: float = R.PRICE_CAP_QUANTILE) -> DataFrame:
    """``clean_listings`` for rows with parsed prices and one row per id."""
    cap = price_cap_stats(priced, quantile).select("price_cap").scalar()
    return fill_listing_defaults(priced.where(F.col("price") <= cap))


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Type dates and prices and flag availability; removes no rows.

    ``is_available`` is true only for the exact text 't'; NULL gives false.
    """
    out = []
    for c in raw.columns:
        if c == DELIVERY:
            continue
        if c == "date":
            out.append(parse_date("date").alias("date"))
        elif c == "price":
            out.append(parse_money("price").alias("price"))
        else:
            out.append(F.col(c))
    out.append(F.col("available").eqNullSafe("t").alias("is_available"))
    return raw.select(*out)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Deduplicate by id, type dates, fill names and comments, add features.

    Adds review_length (code points after the fill), review_year,
    review_month, review_quarter and reviews_by_reviewer (kept reviews of the
    same reviewer; NULL for a NULL reviewer). Steps whose input column is
    absent are skipped.
    """
    df = first_in_file_order(raw, "id") if "id" in raw.columns else raw
    if "date" in df.columns:
        df = df.withColumn("date", parse_date("date"))
    if "reviewer_name" in df.columns:
        df = df.withColumn("reviewer_name", F.coalesce("reviewer_name", F.lit(R.ANONYMOUS_REVIEWER)))
    if "comments" in df.columns:
        df = df.withColumn("comments", F.coalesce("comments", F.lit(R.MISSING_COMMENT)))
        df = df.withColumn("review_length", F.length("comments").cast("int"))
    if "date" in df.columns:
        df = df.withColumns({
            "review_year": F.year("date").cast("int"),
            "review_month": F.month("date").cast("int"),
            "review_quarter": F.quarter("date").cast("int"),
        })
    df = df.drop(DELIVERY)
    if "reviewer_id" in df.columns:
        counts = (df.where(F.col("reviewer_id").isNotNull())
                  .groupBy(F.col("reviewer_id").alias("_reviewer"))
                  .agg(F.count(F.lit(1)).alias("reviews_by_reviewer")))
        df = (df.join(counts, F.col("reviewer_id") == F.col("_reviewer"), "left")
              .drop("_reviewer"))
    return df
