"""Nearest comparable listings against all distances, on positions made up for the test."""

import math
import random

import pytest

from rentscope.operators.nearby import comparable_listings

SCHEMA = ("id long, group string, latitude double, longitude double, price double, occupancy_rate double, "
          "estimated_monthly_revenue double")


def made_up_positions():
    """A crowded building, a dense street, a town, lone places, both poles and the 180th meridian."""
    rng = random.Random(8)
    places = [(-33.9, 18.4)] * 60
    places += [(-33.9 + rng.random() * 1e-4, 18.4 + rng.random() * 1e-4) for _ in range(60)]
    places += [(-34 + rng.random() / 5, 18.3 + rng.random() / 5) for _ in range(60)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(16 + i / 50, side) for i in range(6) for side in (180.0, -180.0, 179.99, -179.99)]
    places += [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (89.999, -60.0)]
    places += [(None, 1.0), (91.0, 1.0), (1.0, float("nan")), (1.0, -181.0)]
    rng.shuffle(places)
    groups = rng.choices(["a", "b", "c"], [20, 10, 1], k=len(places))
    return [(i * 7, group, *place, float(i), 1.0, 2.0) for i, (group, place) in enumerate(zip(groups, places))]


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, row[2:4]) for row in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(half, 1))) + 0.5)


@pytest.mark.parametrize("groups", ["abc", "c", ""])
def test_equals_all_distances(spark, groups):
    rows = [row for row in made_up_positions() if row[1] in groups]
    valid = [r for r in rows if r[2] is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180]
    expected = set()
    for row in valid:
        others = sorted((metres(row, other), other[0], other[4]) for other in valid
                        if other[1] == row[1] and other[0] != row[0])[:5]
        expected |= {(row[0], rank, other, far, price, 1.0, 2.0) for rank, (far, other, price) in enumerate(others, 1)}
    assert {tuple(row) for row in comparable_listings(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_searched_cubes_are_not_broadcast(spark):
    found = comparable_listings(spark.createDataFrame(made_up_positions(), SCHEMA))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
