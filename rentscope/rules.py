"""Business rules: score bands, labels and thresholds.

All thresholds of the investment score, the category and grade labels, the
price segments and the room categories live here so that a team can read
and adjust them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# Investment grades: (grade_id, grade_name, score_min, score_max, recommendation).
INVESTMENT_GRADES = (
    (1, "Excellent", 80, 100, "Strong Buy - High ROI potential"),
    (2, "Good", 60, 79, "Buy - Solid investment"),
    (3, "Fair", 40, 59, "Consider - Review details"),
    (4, "Poor", 0, 39, "Avoid - Low potential"),
)

# Investment categories, worst first: label and highest score. Scores of 0 or less have none.
INVESTMENT_CATEGORIES = (("Poor", 40), ("Fair", 60), ("Good", 80), ("Excellent", 101))

# Nightly price bands, cheapest first: label, upper limit, and whether that price still belongs to the band.
PRICE_SEGMENTS = (
    ("Budget (<R1000)", 1000, False),
    ("Mid-Range (R1000-2000)", 2000, True),
    ("Premium (R2000-3500)", 3500, True),
)
# Every other price, an unknown one included.
TOP_PRICE_SEGMENT = "Luxury (>R3500)"

# Room categories: case-insensitive substring of room_type -> category, first match wins.
ROOM_CATEGORIES = (
    ("entire", "Entire Home"),
    ("private", "Private Room"),
    ("shared", "Shared Room"),
)
ROOM_CATEGORY_OTHER = "Other"

# Fill values used when cleaning.
ANONYMOUS_REVIEWER = "Anonymous"
MISSING_COMMENT = "No comment provided"

HIGH_POTENTIAL_SCORE = 70
TOP_INVESTMENT_SCORE = 60
DASHBOARD_TARGET_SCORE = 70
PRICE_CAP_QUANTILE = 0.99
DAYS_PER_MONTH = 30
MONTHS_PER_YEAR = 12
DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class ScoreRules:
    """Bands of the 0-100 investment score. The first matching band wins."""

    # price: [sweet_low, sweet_high] -> sweet_points; [good_low, sweet_low) -> good_points;
    # above luxury_over -> luxury_points; otherwise other_points.
    price_sweet_low: float = 800
    price_sweet_high: float = 2500
    price_good_low: float = 500
    price_luxury_over: float = 4000
    price_sweet_points: int = 30
    price_good_points: int = 20
    price_luxury_points: int = 5
    price_other_points: int = 10
    # occupancy thresholds (percent) and points, highest first, then the floor.
    occupancy_bands: tuple = ((70, 40), (50, 30), (40, 15))
    occupancy_floor_points: int = 5
    # rating thresholds and points, highest first, then the floor.
    rating_bands: tuple = ((4.8, 20), (4.5, 15), (4.0, 10))
    rating_floor_points: int = 5
    # availability_365: [low, high] -> in_points; below low -> below_points; else 0.
    availability_low: int = 100
    availability_high: int = 250
    availability_in_points: int = 10
    availability_below_points: int = 5
    availability_other_points: int = 0
    max_score: int = 100


DEFAULT_RULES = ScoreRules()
