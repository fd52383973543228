"""Occupancy forecasts per listing and month from the archived calendar.

A month's occupancy is taken as the sum of a listing's own level, the season
(month of the year), the weekdays and holidays that fall into the month, and a
cautious share of what this listing did in the same month of earlier years.
"""

from __future__ import annotations

import datetime as dt
from itertools import chain

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import first_of_month, parse_date
from rentscope.operators.metrics import occupied
from rentscope.session import written

# Years of one month that a listing must have for half of its own deviation to be believed.
OWN_SEASON_YEARS = 5


def past_nights(past_calendar: DataFrame) -> DataFrame:
    """Archived nights with a valid date: listing_id, date, month and whether occupied. Repeats stay."""
    return (past_calendar.select("listing_id", parse_date("date").alias("date"), occupied().alias("is_occupied"))
            .where(F.col("date").isNotNull()).withColumn("month", first_of_month("date")))


def monthly_occupancy(nights: DataFrame) -> DataFrame:
    """Nights and occupancy in percent per listing and month."""
    return nights.groupBy("listing_id", "month").agg(
        F.count(F.lit(1)).alias("nights"), (100 * F.count_if("is_occupied") / F.count(F.lit(1))).alias("occupancy"))


def months_from(start: dt.date, n: int) -> list[dt.date]:
    """``n`` first days of months from ``start`` on, or before it if negative."""
    at = start.year * 12 + start.month - 1
    return [dt.date(m // 12, m % 12 + 1, 1) for m in (range(at, at + n) if n > 0 else range(at + n, at))]


def day_effects(days: list, holidays: dict[dt.date, set[str]], months: list[dt.date]) -> dict[dt.date, float]:
    """What weekdays and holidays add to the occupancy of each month, in percentage points.

    ``days`` has one row (date, nights, occupied) per day of the market. Days are compared with
    others of their month only, so neither the season nor the mix of listings matters.
    """
    kinds = sorted(set(chain.from_iterable(holidays.values())))

    def features(dates: list[dt.date]) -> np.ndarray:
        return np.array([[d.weekday() == i for i in range(7)] + [k in holidays.get(d, ()) for k in kinds]
                         for d in dates], float)

    dates = [day["date"] for day in days]
    nights = np.array([day["nights"] for day in days], float)
    values = np.column_stack([[100 * day["occupied"] for day in days] / nights, features(dates)])
    month = np.unique([d.year * 12 + d.month for d in dates], return_inverse=True)[1]
    sums = np.zeros((month.max() + 1, values.shape[1]))
    np.add.at(sums, month, values * nights[:, None])
    values = (values - (sums / np.bincount(month, nights)[:, None])[month]) * np.sqrt(nights)[:, None]
    effects = np.linalg.lstsq(values[:, 1:], values[:, 0], rcond=None)[0]
    return {m: float((features([m + dt.timedelta(i) for i in range((months_from(m, 2)[1] - m).days)]) @ effects).mean())
            for m in months}


def by_key(values: dict, key: Column) -> Column:
    """The number that ``values`` holds for ``key``."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[key]


def seasonal_points(history: DataFrame) -> dict[int, float]:
    """What each month of the year adds, from ``history`` (listing_id, season, rest).

    Fitted on differences from each listing's own mean, so listings that joined late don't distort
    the season. The window sees the months of one listing.
    """
    own = Window.partitionBy("listing_id")
    names = [f"month_{i}" for i in range(1, 13)]
    flags = {name: (F.col("season") == i).cast("double") for i, name in enumerate(names, 1)}
    apart = history.select("rest", "listing_id", *[c.alias(name) for name, c in flags.items()]).select(
        *[(F.col(name) - F.avg(name).over(own)).alias(name) for name in ("rest", *names)])
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(apart)
    model = LinearRegression(labelCol="rest", fitIntercept=False, regParam=1e-6, standardization=False,
                             solver="normal").fit(rows)
    return {i: float(c) for i, c in enumerate(model.coefficients, 1)}


def predicted_months(monthly: DataFrame, days: list, holidays: dict[dt.date, set[str]], listings: DataFrame,
                     months: list[dt.date]) -> DataFrame:
    """Predicted occupancy of ``listings`` in ``months``, learnt from what lies before the first of them.

    A listing without earlier nights gets the market's mean level; without any earlier night at
    all, predictions are NULL.
    """
    asked = listings.withColumn("month", F.explode(F.array(*map(F.lit, months))))
    days = [day for day in days if day["date"] < months[0]]
    if not days:
        return asked.withColumn("predicted_occupancy", F.lit(None).cast("double"))
    known = months_from(min(day["date"] for day in days).replace(day=1), 1)[0]
    span = (months[-1].year - known.year) * 12 + months[-1].month - known.month + 1
    effects = day_effects(days, holidays, months_from(known, span))
    history = monthly.where(F.col("month") < months[0]).select(
        "listing_id", F.month("month").alias("season"), (F.col("occupancy") - by_key(effects, F.col("month"))).alias("rest"))
    season = seasonal_points(history)
    # One row per listing: its level, and by month of the year what it did beyond level and season.
    adjusted = history.withColumn("rest", F.col("rest") - by_key(season, F.col("season")))
    per_listing = adjusted.groupBy("listing_id").agg(
        F.avg("rest").alias("level"), F.collect_list(F.struct("season", "rest")).alias("past"))
    market = per_listing.agg(F.avg("level")).scalar()
    same = F.filter("past", lambda row: row["season"] == F.month("month"))
    beyond = F.aggregate(same, F.lit(0.0), lambda total, row: total + row["rest"] - F.col("level"))
    own = F.coalesce(beyond / (F.size(same) + OWN_SEASON_YEARS), F.lit(0.0))
    total = (F.coalesce("level", market) + own + by_key(season, F.month("month")) + by_key(effects, F.col("month")))
    return asked.join(per_listing, "listing_id", "left").select(
        "listing_id", "month", F.least(F.greatest(total, F.lit(0.0)), F.lit(100.0)).alias("predicted_occupancy"))


def occupancy_forecast(past_calendar: DataFrame, holidays: DataFrame, months: int = 12) -> DataFrame:
    """Forecast of the next ``months`` and a backtest of the last ones, for every archived listing.

    Backtest predictions learn only from nights before the backtest. The archive is read twice and
    summed at once: to listings and months, and to the days of the market, of which there is one
    row each.
    """
    nights = past_nights(past_calendar)
    monthly = written(monthly_occupancy(nights), "monthly-occupancy")
    days = nights.groupBy("date").agg(F.count(F.lit(1)).alias("nights"), F.count_if("is_occupied").alias("occupied")).collect()
    marked: dict[dt.date, set[str]] = {}
    for row in holidays.select(parse_date("date").alias("date"), "kind").where(F.col("date").isNotNull()).collect():
        marked.setdefault(row["date"], set()).add(row["kind"] or "")
    listings = monthly.select("listing_id").distinct()
    if not days:
        return listings.select("listing_id", F.lit(None).cast("date").alias("month"), F.lit("").alias("kind"),
                               F.lit(0.0).alias("actual_occupancy"), F.lit(0.0).alias("predicted_occupancy"))
    after = months_from(max(day["date"] for day in days).replace(day=1), 2)[1]
    tested = predicted_months(monthly, days, marked, listings, months_from(after, -months)).join(
        monthly.select("listing_id", "month", F.col("occupancy").alias("actual_occupancy")), ["listing_id", "month"], "left")
    coming = predicted_months(monthly, days, marked, listings, months_from(after, months))
    return tested.withColumn("kind", F.lit("backtest")).unionByName(
        coming.withColumns({"kind": F.lit("forecast"), "actual_occupancy": F.lit(None).cast("double")})).select(
        "listing_id", "month", "kind", "actual_occupancy", "predicted_occupancy")
