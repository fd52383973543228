"""Models: held-out accuracy beats a constant predictor; clusters and prices are sane."""

from pyspark.sql import functions as F

from rentscope.operators import models
from rentscope.plans.delivery import Delivery


def test_occupancy_model_beats_the_mean_on_held_out_rows(spark, data_root):
    enriched = Delivery(spark, f"{data_root}/sf0.1").enriched.cache()
    out = models.occupancy_model(enriched, max_iter=20)
    assert out.count() == enriched.count()
    train_mean = out.where(F.col("split") == "train").agg(F.avg("occupancy_rate")).first()[0]
    test = out.where(F.col("split") == "test")
    err = test.agg(F.avg((F.col("predicted_occupancy") - F.col("occupancy_rate")) ** 2)).first()[0]
    base = test.agg(F.avg((F.lit(train_mean) - F.col("occupancy_rate")) ** 2)).first()[0]
    assert err < base


def held_out_errors(out):
    mean = out.where(F.col("split") == "train").agg(F.avg("review_scores_rating")).first()[0]
    test = out.where(F.col("split") == "test")
    err = test.agg(F.avg((F.col("predicted_rating") - F.col("review_scores_rating")) ** 2)).first()[0]
    base = test.agg(F.avg((F.lit(mean) - F.col("review_scores_rating")) ** 2)).first()[0]
    return err, base


def test_review_rating_model_learns_words_that_carry_the_stars(spark):
    # Invented reviews: the words decide the stars, with filler words around them.
    words = {5.0: "wonderful spotless", 4.0: "good comfortable", 2.0: "noisy cramped", 1.0: "filthy awful"}
    fillers = ["we", "stayed", "here", "in", "june", "with", "kids", "and", "the", "dog"]
    rows = []
    for i in range(3000):
        stars = list(words)[i % 4]
        text = f"{fillers[i % 10]} {words[stars]} {fillers[(i * 7) % 10]}"
        rows.append((i, i % 50, text, stars if i % 9 else None))
    reviews = spark.createDataFrame(rows, "id bigint, listing_id bigint, comments string, review_scores_rating double")
    out = models.review_rating_model(reviews, num_features=1 << 12).cache()
    err, base = held_out_errors(out)
    assert err < 0.1 * base
    unrated = out.where(F.col("split") == "unrated")
    assert unrated.count() == len([r for r in rows if r[3] is None])
    assert unrated.where(F.col("predicted_rating").isNull()).count() == 0


def test_review_rating_model_splits_comments_into_words_once(spark, monkeypatch):
    fitted = []
    fit = models.TrainValidationSplit.fit
    monkeypatch.setattr(models.TrainValidationSplit, "fit", lambda self, data: fitted.append(data) or fit(self, data))
    # Made-up comments.
    reviews = spark.createDataFrame([(i, 1, ("good", "bad")[i % 2], 5.0 - i % 2) for i in range(60)],
                                    "id bigint, listing_id bigint, comments string, review_scores_rating double")
    assert models.review_rating_model(reviews, num_features=16, reg_grid=(0.1,)).count() == 60
    assert "comments" not in fitted[0].columns


def test_review_rating_model_on_the_delivery_stays_at_the_baseline(spark, data_root):
    # The delivery's comments do not depend on the stars, so the regularised model must
    # not do materially worse than predicting the training mean.
    reviews = Delivery(spark, f"{data_root}/sf0.01").reviews
    out = models.review_rating_model(reviews).cache()
    assert out.count() == reviews.count()
    err, base = held_out_errors(out)
    assert err < 1.05 * base


def test_geo_clusters_and_price_recommendation(spark, data_root):
    d = Delivery(spark, f"{data_root}/sf0.01")
    clusters = models.geo_clusters(d.enriched, k=5).cache()
    assert clusters.select("cluster_id").distinct().count() == 5
    assert clusters.count() == d.enriched.where(F.col("latitude").isNotNull()).count()
    sizes = clusters.groupBy("cluster_id").count().collect()
    assert all(r["count"] == clusters.where(F.col("cluster_id") == r["cluster_id"]).first()["cluster_listings"]
               for r in sizes)
    recs = models.price_recommendation(d.enriched, d.calendar).cache()
    assert recs.count() == d.enriched.count()
    bad = recs.where((F.col("recommended_price") < F.col("comparable_median_price") * 0.8 - 1e-9)
                     | (F.col("recommended_price") > F.col("comparable_median_price") * 1.2 + 1e-9))
    assert bad.count() == 0
    assert recs.where(F.col("peak_month").isNull() | ~F.col("peak_month").between(1, 12)).count() == 0


def test_price_is_not_adjusted_without_a_calendar(spark):
    enriched = spark.createDataFrame(
        [(1, 100.0, 50.0, "Centre", "Private room", 2), (2, 100.0, 100.0, "Centre", "Private room", 2),
         (3, 100.0, 0.0, "Centre", "Private room", 2)],
        "id long, price double, occupancy_rate double, neighbourhood_cleansed string, room_type string, "
        "accommodates long")
    calendar = spark.sql("""SELECT id AS listing_id, DATE'2026-07-01' AS date, 'f' AS available
                            FROM VALUES (1L), (2L) AS t(id)""")
    found = {r.id: r for r in models.price_recommendation(enriched, calendar).collect()}
    assert found[3].occupancy_rate is None and found[3].recommended_price == 100.0
    assert found[1].comparable_occupancy == 75.0 and found[1].recommended_price == 80.0
    assert found[2].recommended_price == 120.0
