"""Column expressions shared by the operators. All run inside the JVM."""

from rentscope.functions.dates import first_of_month, is_weekend, parse_date
from rentscope.functions.money import NUMBER_PATTERN, parse_money
from rentscope.functions.rounding import half_even, view_round
from rentscope.functions.scoring import (
    availability_points, grade_id, investment_category, investment_score,
    occupancy_points, price_points, price_segment, rating_points, room_category,
)

__all__ = [
    "NUMBER_PATTERN", "availability_points", "first_of_month", "grade_id", "half_even",
    "investment_category", "investment_score", "is_weekend", "occupancy_points",
    "parse_date", "parse_money", "price_points", "price_segment", "rating_points",
    "room_category", "view_round",
]
