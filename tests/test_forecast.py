"""Occupancy forecasts on an archive made up for the test, with a season, holidays and newcomers."""

import datetime as dt
import random

import pytest

from rentscope.operators.forecast import occupancy_forecast

SCHEMA = "listing_id long, date string, available string"
START, DAYS = dt.date(2023, 7, 1), 1096


@pytest.fixture(scope="module")
def archive():
    rng = random.Random(2)
    rows = []
    for listing in range(40):
        level, joined = rng.uniform(0.2, 0.6), 0 if listing < 30 else rng.randrange(DAYS)
        for i in range(joined, DAYS):
            day = START + dt.timedelta(i)
            chance = level + (0.3 if day.month in (12, 1) else 0) + (0.3 if day.day == 9 else 0)
            rows.append((listing, day.isoformat(), "f" if rng.random() < chance else "t"))
    return rows + [(1, None, "t"), (1, "2026-02-29", "f"), (99, None, "t")]


@pytest.fixture(scope="module")
def holidays(spark):
    days = [((START + dt.timedelta(i)).isoformat(), "ninth", "public") for i in range(DAYS + 400)
            if (START + dt.timedelta(i)).day == 9]
    return spark.createDataFrame(days, "date string, name string, kind string")


def predictions(spark, rows, holidays):
    return {(r.listing_id, r.month): r for r in
            occupancy_forecast(spark.createDataFrame(rows, SCHEMA).repartition(8), holidays).collect()}


def test_season_beats_the_mean_and_the_backtest_sees_no_later_night(spark, archive, holidays):
    found = predictions(spark, archive, holidays)
    assert len(found) == 40 * 24
    assert all(0 <= r.predicted_occupancy <= 100 for r in found.values())
    cut = "2025-07-01"
    monthly = {}
    for listing, day, available in archive:
        if day and day < cut and day != "2026-02-29":
            monthly.setdefault(listing, {}).setdefault(day[:7], []).append(100 * (available != "t"))
    means = {k: sum(sum(m) / len(m) for m in v.values()) / len(v) for k, v in monthly.items()}
    known = [r for r in found.values() if r.actual_occupancy is not None and r.listing_id in means]
    error = sum(abs(r.actual_occupancy - r.predicted_occupancy) for r in known)
    assert error < 0.8 * sum(abs(r.actual_occupancy - means[r.listing_id]) for r in known)
    # Later nights turned round: the backtest's predictions stay.
    turned = [(a, b, ("t" if c == "f" else "f") if b and b >= cut else c) for a, b, c in archive]
    other = predictions(spark, turned, holidays)
    for key, row in found.items():
        if row.kind == "backtest":
            assert other[key].predicted_occupancy == pytest.approx(row.predicted_occupancy)


def test_short_and_empty_archives(spark, archive, holidays):
    short = predictions(spark, [row for row in archive if row[1] and row[1] > "2026-05-15"], holidays)
    assert all((r.predicted_occupancy is None) == (r.kind == "backtest") for r in short.values())
    assert predictions(spark, [(1, None, "t")], holidays) == {}
