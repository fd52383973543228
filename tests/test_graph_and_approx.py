"""Connected components against union-find; approximate statistics within their bounds."""

import math

from pyspark.sql import functions as F

from rentscope.operators import approx, cleaning, graph
from rentscope.plans.delivery import Delivery


def union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for listing, reviewer in edges:
        a, b = find(("l", listing)), find(("r", reviewer))
        if a != b:
            parent[a] = b
    groups = {}
    for listing, _ in edges:
        groups.setdefault(find(("l", listing)), set()).add(listing)
    return {l: (min(g), len(g)) for g in groups.values() for l in g}


def test_components_small_graph(spark):
    rows = [(1, 100), (2, 100), (2, 101), (3, 101), (4, 102), (5, None), (6, 103), (6, 103), (7, 104), (8, 104)]
    reviews = spark.createDataFrame(rows, "listing_id bigint, reviewer_id bigint")
    got = {r["listing_id"]: (r["component_id"], r["component_listings"])
           for r in graph.listing_components(reviews).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 6: (6, 1), 7: (7, 2), 8: (7, 2)}


def test_components_match_union_find_on_delivery(spark, data_root):
    reviews = Delivery(spark, f"{data_root}/sf0.01").reviews
    edges = [(r[0], r[1]) for r in reviews.where(F.col("reviewer_id").isNotNull())
             .select("listing_id", "reviewer_id").distinct().collect()]
    got = {r["listing_id"]: (r["component_id"], r["component_listings"])
           for r in graph.listing_components(reviews).collect()}
    assert got == union_find_components(edges)


def test_approx_statistics_within_bounds(spark, data_root):
    d = Delivery(spark, f"{data_root}/sf0.01")
    priced = cleaning.dedup_listings(d.raw_listings)
    cap = approx.approx_price_cap(priced).first()
    values = sorted(r["price"] for r in priced.where(F.col("price").isNotNull()).collect())
    n = len(values)
    assert cap["priced_rows"] == n and cap["price_cap"] in values
    ranks = [i + 1 for i, v in enumerate(values) if v == cap["price_cap"]]
    assert any(abs(r - 0.99 * n) <= 0.001 * n + 1 for r in ranks)
    assert cap["rows_kept"] == priced.where(F.col("price") <= cap["price_cap"]).count()

    quant = approx.approx_neighbourhood_price_quantiles(d.listings).collect()
    by_hood = {}
    for r in d.listings.where(F.col("neighbourhood_cleansed").isNotNull()).select(
            "neighbourhood_cleansed", "price").collect():
        by_hood.setdefault(r[0], []).append(r[1])
    for row in quant:
        prices = sorted(by_hood[row["neighbourhood_cleansed"]])
        assert row["listings"] == len(prices)
        for q, value in ((0.5, row["median_price"]), (0.9, row["p90_price"])):
            ranks = [i + 1 for i, v in enumerate(prices) if v == value]
            assert any(abs(r - q * len(prices)) <= 0.01 * len(prices) + 1 for r in ranks)

    est = {r["listing_id"]: r for r in approx.approx_distinct_reviewers(d.reviews).collect()}
    exact = d.reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"),
                                                F.count_distinct("reviewer_id").alias("k")).collect()
    for r in exact:
        e = est[r["listing_id"]]
        assert e["reviews"] == r["n"]
        assert abs(e["distinct_reviewers"] - r["k"]) <= math.ceil(0.05 * r["k"])


def test_a_listing_with_few_reviewers_takes_a_small_sketch(spark):
    rows = [(1, 7), (1, 7), (1, 8), (2, None), (None, 9)]
    reviews = spark.createDataFrame(rows, "listing_id bigint, reviewer_id bigint")
    counted = approx.approx_distinct_reviewers(reviews)
    assert sorted(map(tuple, counted.collect())) == [(1, 3, 2), (2, 1, 0)]
    # A plain hash aggregate reserves every register for every listing.
    assert "ObjectHashAggregate" in counted._jdf.queryExecution().executedPlan().toString()
