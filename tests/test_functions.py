"""Column expressions: parsing, score bands on both sides of every boundary, rounding."""

import pytest
from pyspark.sql import functions as F

from rentscope.functions import (
    availability_points, grade_id, half_even, investment_category, investment_score,
    occupancy_points, parse_date, parse_money, price_points, price_segment, rating_points,
    room_category, view_round,
)


def one(spark, expr, value, ddl):
    if ddl == "double" and value is not None:
        value = float(value)
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("$1,234.50", 1234.5), ("$0.00", 0.0), ("1000", 1000.0), ("-5", -5.0), ("1e3", 1000.0),
    ("$1,125,286.00", 1125286.0), ("+7.25", 7.25), (None, None), ("", None), ("on request", None),
    ("R1 450", None), ("R500", None), ("nan", None), ("inf", None), ("1e400", None), (" 100", None),
    ("12d", None), ("0x1p3", None), ("$", None),
])
def test_parse_money(spark, text, expected):
    assert one(spark, parse_money, text, "string") == expected


@pytest.mark.parametrize("text,ok", [
    ("2026-07-01", True), ("2027-02-29", False), (None, False), ("2026-7-1", False),
    ("2026-13-01", False), ("01/07/2026", False), ("2024-02-29", True),
])
def test_parse_date(spark, text, ok):
    assert (one(spark, parse_date, text, "string") is not None) == ok


@pytest.mark.parametrize("price,points", [
    (799.99, 20), (800, 30), (2500, 30), (2500.01, 10), (499.99, 10), (500, 20), (4000, 10),
    (4000.01, 5), (0, 10), (-5, 10), (None, 10)])
def test_price_points(spark, price, points):
    assert one(spark, price_points, price, "double") == points


@pytest.mark.parametrize("occ,points", [(70, 40), (69.999, 30), (50, 30), (49.99, 15), (40, 15), (39.9, 5), (None, 5)])
def test_occupancy_points(spark, occ, points):
    assert one(spark, occupancy_points, occ, "double") == points


@pytest.mark.parametrize("rating,points", [(4.8, 20), (4.79, 15), (4.5, 15), (4.49, 10), (4.0, 10), (3.99, 5), (0.0, 5), (None, 5)])
def test_rating_points(spark, rating, points):
    assert one(spark, rating_points, rating, "double") == points


@pytest.mark.parametrize("avail,points", [(99, 5), (100, 10), (250, 10), (251, 0), (0, 5), (None, 0)])
def test_availability_points(spark, avail, points):
    assert one(spark, availability_points, avail, "bigint") == points


def test_score_is_capped_sum(spark):
    df = spark.createDataFrame([(1000.0, 80.0, 4.9, 150)], "p double, o double, r double, a bigint")
    row = df.select(investment_score("p", "o", "r", "a").alias("s")).first()
    assert row["s"] == 100


@pytest.mark.parametrize("score,category,grade", [
    (0, None, 4), (15, "Poor", 4), (40, "Poor", 3), (41, "Fair", 3), (60, "Fair", 2), (61, "Good", 2),
    (80, "Good", 1), (81, "Excellent", 1), (100, "Excellent", 1)])
def test_category_and_grade_disagree_at_boundaries(spark, score, category, grade):
    assert one(spark, investment_category, score, "bigint") == category
    assert one(spark, grade_id, score, "bigint") == grade


@pytest.mark.parametrize("price,segment", [
    (999.99, "Budget (<R1000)"), (-1, "Budget (<R1000)"), (1000, "Mid-Range (R1000-2000)"),
    (2000, "Mid-Range (R1000-2000)"), (2000.5, "Premium (R2000-3500)"), (3500, "Premium (R2000-3500)"),
    (3500.01, "Luxury (>R3500)"), (None, "Luxury (>R3500)")])
def test_price_segment(spark, price, segment):
    assert one(spark, price_segment, price, "double") == segment


@pytest.mark.parametrize("room,category", [
    ("Entire home/apt", "Entire Home"), ("ENTIRE HOME/APT ", "Entire Home"), ("Private room", "Private Room"),
    ("Shared room", "Shared Room"), ("Hotel room", "Other"), ("private entire", "Entire Home")])
def test_room_category(spark, room, category):
    assert one(spark, room_category, room, "string") == category


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125, 2.5, 3.5, -2.5)], "a double, b double, c double, d double")
    row = df.select(half_even(F.col("a"), 2).alias("a"), half_even(F.col("b"), 0).alias("b"),
                    view_round(F.col("b"), 0).alias("vb"), view_round(F.col("d"), 0).alias("vd"),
                    half_even(F.col("c"), 0).alias("c")).first()
    assert row["a"] == 0.12 and row["b"] == 2.0 and row["c"] == 4.0
    assert row["vb"] == 3.0 and row["vd"] == -3.0


def test_money_rejects_a_trailing_newline(spark):
    rows = spark.createDataFrame([("$100.00\n",), ("$100.00",)], "price string")
    assert [r[0] for r in rows.select(parse_money("price")).collect()] == [None, 100.0]
