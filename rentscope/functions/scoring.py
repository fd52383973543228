"""Investment score, category, grade, price segment and room category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope import rules as R


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_points(price: Column | str, r: R.ScoreRules = R.DEFAULT_RULES) -> Column:
    p = _col(price)
    return (F.when(p.between(r.price_sweet_low, r.price_sweet_high), r.price_sweet_points)
            .when((p >= r.price_good_low) & (p < r.price_sweet_low), r.price_good_points)
            .when(p > r.price_luxury_over, r.price_luxury_points)
            .otherwise(r.price_other_points))


def _banded(value: Column, bands: tuple, floor: int) -> Column:
    expr = None
    for threshold, points in bands:
        cond = value >= threshold
        expr = F.when(cond, points) if expr is None else expr.when(cond, points)
    return expr.otherwise(floor)


def occupancy_points(occupancy: Column | str, r: R.ScoreRules = R.DEFAULT_RULES) -> Column:
    return _banded(_col(occupancy), r.occupancy_bands, r.occupancy_floor_points)


def rating_points(rating: Column | str, r: R.ScoreRules = R.DEFAULT_RULES) -> Column:
    return _banded(_col(rating), r.rating_bands, r.rating_floor_points)


def availability_points(availability: Column | str, r: R.ScoreRules = R.DEFAULT_RULES) -> Column:
    a = _col(availability)
    return (F.when(a.between(r.availability_low, r.availability_high), r.availability_in_points)
            .when(a < r.availability_low, r.availability_below_points)
            .otherwise(r.availability_other_points))


def investment_score(price, occupancy, rating, availability,
                     r: R.ScoreRules = R.DEFAULT_RULES) -> Column:
    """Sum of the four factor points, capped at the maximum score, as bigint.

    A NULL input fails every comparison and takes its factor's last band.
    """
    total = (price_points(price, r) + occupancy_points(occupancy, r)
             + rating_points(rating, r) + availability_points(availability, r))
    return F.least(total, F.lit(r.max_score)).cast("bigint")


def investment_category(score: Column | str) -> Column:
    """Label of the first category whose highest score is not exceeded; NULL outside all of them."""
    s = _col(score)
    expr = F.when(s <= 0, None)
    for label, highest in R.INVESTMENT_CATEGORIES:
        expr = expr.when(s <= highest, label)
    return expr


def grade_id(score: Column | str) -> Column:
    """The best grade whose lowest score is reached; the last grade for anything else, NULL included."""
    *better, last = R.INVESTMENT_GRADES
    return _banded(_col(score), tuple((g[2], g[0]) for g in better), last[0]).cast("bigint")


def price_segment(price: Column | str) -> Column:
    """Nightly price band; NULL falls into the last (luxury) band."""
    p = _col(price)
    expr = F
    for label, limit, included in R.PRICE_SEGMENTS:
        expr = expr.when(p <= limit if included else p < limit, label)
    return expr.otherwise(R.TOP_PRICE_SEGMENT)


def room_category(room_type: Column | str) -> Column:
    """Case-insensitive substring classification of the room type text."""
    rt = _col(room_type)
    expr = None
    for needle, label in R.ROOM_CATEGORIES:
        cond = rt.ilike(f"%{needle}%")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(R.ROOM_CATEGORY_OTHER)
