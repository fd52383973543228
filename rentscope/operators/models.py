"""Models over the enriched listings and reviews, built with Spark ML.

* ``geo_clusters``: k-means on position, market areas independent of the
  neighbourhood labels.
* ``occupancy_model``: gradient-boosted trees predicting occupancy from
  price, room category, neighbourhood, rating, capacity and the reported
  availability.
* ``price_recommendation``: a comparable-listings price, adjusted for the
  listing's occupancy against its comparables and for the calendar's
  seasonal demand.
* ``review_rating_model``: hashed word features and a linear model that
  learns stars from comment text and scores unrated reviews.

Rows are split into training and held-out sets by a hash of their id, so a
split is reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler,
)
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions import room_category
from rentscope.operators.metrics import occupied
from rentscope.session import written


def holdout_flag(key: Column, test_percent: int = 20) -> Column:
    """True for the held-out share of rows, chosen by a hash of the key."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < test_percent


def geo_clusters(enriched: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster listings by latitude and longitude into k market areas.

    Returns one row per positioned listing with its cluster, the cluster
    centre and the cluster's listing count and mean monthly revenue.
    """
    pts = enriched.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "neighbourhood_cleansed", "latitude", "longitude", "estimated_monthly_revenue")
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="_xy")
    model = Pipeline(stages=[features, KMeans(k=k, seed=seed, featuresCol="_xy",
                                              predictionCol="cluster_id")]).fit(pts)
    assigned = model.transform(pts).drop("_xy")
    centres = model.stages[-1].clusterCenters()
    centre_rows = enriched.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster_id int, center_latitude double, center_longitude double")
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_listings"),
        F.avg("estimated_monthly_revenue").alias("cluster_avg_monthly_revenue"))
    return (assigned.join(stats, "cluster_id").join(F.broadcast(centre_rows), "cluster_id")
            .select("id", "neighbourhood_cleansed", "latitude", "longitude", "cluster_id",
                    "center_latitude", "center_longitude", "cluster_listings",
                    "cluster_avg_monthly_revenue"))


# Numeric features of the occupancy model. The reported availability_365 is known for a new
# listing as soon as it is scraped and is by far the strongest predictor of occupancy.
OCCUPANCY_FEATURES = ("price", "review_scores_rating", "accommodates", "availability_365")


def occupancy_model(enriched: DataFrame, seed: int = 11, max_iter: int = 40) -> DataFrame:
    """Train on most listings, predict occupancy for every listing.

    Returns id, split ('train' or 'test'), actual and predicted occupancy,
    so held-out accuracy can be read off the test rows.
    """
    # Trees split on a sentinel: a missing numeric feature becomes -1.
    data = enriched.select(
        "id", "occupancy_rate",
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in OCCUPANCY_FEATURES],
        room_category("room_type").alias("room_category"),
        F.coalesce("neighbourhood_cleansed", F.lit("(none)")).alias("neighbourhood"),
        holdout_flag(F.col("id")).alias("_test"))
    stages = [
        StringIndexer(inputCols=["room_category", "neighbourhood"],
                      outputCols=["_room_i", "_hood_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_room_i", "_hood_i"], outputCols=["_room_v", "_hood_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*OCCUPANCY_FEATURES, "_room_v", "_hood_v"], outputCol="_x",
                        handleInvalid="keep"),
        GBTRegressor(featuresCol="_x", labelCol="occupancy_rate", predictionCol="predicted_occupancy",
                     maxIter=max_iter, maxDepth=4, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(data.where(~F.col("_test")))
    scored = model.transform(data)
    return scored.select(
        "id", F.when(F.col("_test"), "test").otherwise("train").alias("split"),
        "occupancy_rate",
        F.least(F.greatest(F.col("predicted_occupancy"), F.lit(0.0)), F.lit(100.0))
        .alias("predicted_occupancy"))


def price_recommendation(enriched: DataFrame, clean_calendar: DataFrame,
                         max_adjust: float = 0.2) -> DataFrame:
    """Suggested nightly price per listing from comparables, occupancy and season.

    Comparables share neighbourhood, room category and guest capacity. The
    base is their approximate median price; it is raised or lowered by the
    listing's occupancy gap to its comparables (at most ``max_adjust``),
    and the peak-month price scales it by that month's market occupancy
    relative to the yearly mean. Occupancy counts only where the listing has
    a calendar; without one it is NULL and the base stays as it is.
    """
    comp_key = [F.coalesce("neighbourhood_cleansed", F.lit("(none)")).alias("_hood"),
                room_category("room_type").alias("_cat"),
                F.coalesce(F.col("accommodates").cast("long"), F.lit(-1)).alias("_cap")]
    known = clean_calendar.select(F.col("listing_id").alias("id")).distinct().withColumn("_known", F.lit(True))
    base = enriched.join(known, "id", "left").select(
        "id", "price", F.when(F.col("_known"), F.col("occupancy_rate")).alias("occupancy_rate"), *comp_key)
    comps = base.groupBy("_hood", "_cat", "_cap").agg(
        F.count(F.lit(1)).alias("comparable_listings"),
        F.percentile_approx("price", 0.5, 10_000).alias("comparable_median_price"),
        F.avg("occupancy_rate").alias("comparable_occupancy"))
    j = base.join(comps, ["_hood", "_cat", "_cap"])
    gap = F.coalesce((F.col("occupancy_rate") - F.col("comparable_occupancy")) / 100, F.lit(0.0))
    adjust = F.least(F.greatest(gap, F.lit(-max_adjust)), F.lit(max_adjust))
    recommended = F.col("comparable_median_price") * (1 + adjust)
    monthly = (clean_calendar.where(F.col("date").isNotNull())
               .groupBy(F.month("date").alias("month"))
               .agg(F.avg(occupied().cast("double")).alias("_occ")))
    yearly = monthly.agg(F.avg("_occ")).scalar()
    peak = monthly.agg(F.max_by("month", "_occ").alias("m"), F.max("_occ").alias("o"))
    peak_month = peak.select("m").scalar()
    peak_factor = peak.select(F.when(yearly > 0, F.col("o") / yearly)).scalar()
    return j.select(
        "id", "price", "comparable_listings", "comparable_median_price", "occupancy_rate",
        "comparable_occupancy", recommended.alias("recommended_price"),
        peak_month.cast("int").alias("peak_month"),
        (recommended * F.coalesce(peak_factor, F.lit(1.0))).alias("peak_month_price"))


REG_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)


def review_rating_model(clean_reviews: DataFrame, num_features: int = 1 << 16,
                        reg_grid: tuple = REG_GRID, seed: int = 5) -> DataFrame:
    """Learn stars from comment text on rated reviews; score every review.

    The regularisation strength is chosen on a validation share of the
    training rows. Returns id, listing_id, split ('train', 'test' or
    'unrated'), the given rating (NULL when unrated) and the predicted
    rating clipped to 1-5.
    """
    data = clean_reviews.select(
        "id", "listing_id", "comments", "review_scores_rating",
        F.when(F.col("review_scores_rating").isNull(), "unrated")
        .when(holdout_flag(F.col("id")), "test").otherwise("train").alias("split"))
    words = RegexTokenizer(inputCol="comments", outputCol="_tok", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    counts = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=num_features)
    # Word counts depend on no fit: they are taken once, not again for every regularisation strength.
    data = written(counts.transform(words.transform(data)).drop("comments", "_tok"), "review-words")
    # L-BFGS keeps one gradient vector per task; the normal-equation solver
    # would build a features-by-features matrix.
    regression = LinearRegression(featuresCol="_x", labelCol="review_scores_rating", solver="l-bfgs",
                                  predictionCol="_pred", elasticNetParam=0.0, maxIter=50)
    tuned = TrainValidationSplit(
        estimator=Pipeline(stages=[IDF(inputCol="_tf", outputCol="_x"), regression]),
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(reg_grid)).build(),
        evaluator=RegressionEvaluator(labelCol="review_scores_rating", predictionCol="_pred"),
        trainRatio=0.8, seed=seed)
    train = data.where(F.col("split") == "train").select("review_scores_rating", "_tf")
    model = tuned.fit(train).bestModel
    scored = model.transform(data)
    return scored.select(
        "id", "listing_id", "split", "review_scores_rating",
        F.least(F.greatest(F.col("_pred"), F.lit(1.0)), F.lit(5.0)).alias("predicted_rating"))
