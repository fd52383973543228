"""Calendar analytics: occupancy by month, day, day type and neighbourhood.

The calendar is the largest table and one multi-unit listing supplies a
large share of its rows. Every report here first aggregates the calendar to
(listing, period) grain with a map-side combined aggregate; only that much
smaller result is joined to listings or to the holiday list. Figures over
all periods (the all-month mean, the weekday baseline) are window totals
over the few grouped rows, so the calendar is read once per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import first_of_month, is_weekend, parse_date
from rentscope.operators.metrics import occupied


def _dated(clean_calendar: DataFrame) -> DataFrame:
    return clean_calendar.where(F.col("date").isNotNull())


def _rate(occ: Column, rows: Column) -> Column:
    """100 * occupied / rows."""
    return 100 * occ / rows


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct valid holiday days of any kind (a small fixed table)."""
    return (holidays.select(parse_date("date").alias("_hday"))
            .where(F.col("_hday").isNotNull()).distinct())


def calendar_partials(clean_calendar: DataFrame, *period: Column) -> DataFrame:
    """Rows, occupied rows and price sum/count per (listing_id, period...)."""
    return (_dated(clean_calendar)
            .groupBy("listing_id", *period)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(occupied()).alias("occupied"),
                 F.sum("price").alias("price_sum"), F.count("price").alias("price_n")))


def monthly_occupancy(clean_calendar: DataFrame) -> DataFrame:
    """Occupancy per (listing_id, first day of month), all listing ids."""
    g = (_dated(clean_calendar)
         .groupBy("listing_id", first_of_month("date").alias("month"))
         .agg(F.count(F.lit(1)).alias("days"), F.count_if(occupied()).alias("occupied_days")))
    return g.select("listing_id", "month", "days", "occupied_days",
                    _rate(F.col("occupied_days"), F.col("days")).alias("occupancy_rate"))


def neighbourhood_monthly_occupancy(clean_calendar: DataFrame, enriched: DataFrame) -> DataFrame:
    """Occupancy and mean calendar price per (neighbourhood, month)."""
    part = calendar_partials(clean_calendar, first_of_month("date").alias("month"))
    hoods = enriched.select(F.col("id").alias("_lid"), "neighbourhood_cleansed") \
        .where(F.col("neighbourhood_cleansed").isNotNull())
    j = part.join(hoods, F.col("listing_id") == F.col("_lid"))
    g = j.groupBy("neighbourhood_cleansed", "month").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.sum("rows").alias("listing_nights"), F.sum("occupied").alias("_occ"),
        F.sum("price_sum").alias("_ps"), F.sum("price_n").alias("_pn"))
    return g.select("neighbourhood_cleansed", "month", "listings", "listing_nights",
                    _rate(F.col("_occ"), F.col("listing_nights")).alias("occupancy_rate"),
                    F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn")).alias("avg_calendar_price"))


def seasonality(clean_calendar: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per month of year: occupancy, revenue per listing-night and uplift over all months.

    Revenue of a night is the listing's cleaned price when occupied, else 0.
    """
    part = calendar_partials(clean_calendar, F.month("date").alias("month"))
    prices = enriched.select(F.col("id").alias("_lid"), F.col("price").alias("_price"))
    j = part.join(prices, F.col("listing_id") == F.col("_lid"))
    g = j.groupBy("month").agg(
        F.sum("rows").alias("listing_nights"), F.sum("occupied").alias("_occ"),
        F.sum(F.col("_price") * F.col("occupied")).alias("_rev"))
    every_month = Window.partitionBy()
    overall = F.sum("_rev").over(every_month) / F.sum("listing_nights").over(every_month)
    rpn = F.col("_rev") / F.col("listing_nights")
    return g.select(
        F.col("month").cast("int"), "listing_nights",
        _rate(F.col("_occ"), F.col("listing_nights")).alias("occupancy_pct"),
        rpn.alias("revenue_per_night"),
        F.when(overall != 0, 100 * (rpn / overall - 1)).alias("revenue_uplift_pct"))


def _daily(clean_calendar: DataFrame) -> DataFrame:
    return (_dated(clean_calendar).groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(occupied()).alias("occupied_rows"),
                 F.sum("price").alias("price_sum"), F.count("price").alias("price_n")))


def daily_market_occupancy(clean_calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Market-wide occupancy per calendar day with weekend and holiday flags."""
    j = _daily(clean_calendar).join(holiday_dates(holidays), F.col("date") == F.col("_hday"), "left")
    return j.select("date", "rows", "occupied_rows",
                    _rate(F.col("occupied_rows"), F.col("rows")).alias("occupancy_rate"),
                    is_weekend("date").alias("is_weekend"),
                    F.col("_hday").isNotNull().alias("is_holiday"))


def holiday_uplift(clean_calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Occupancy and mean price on holidays, weekends and weekdays, and uplift over weekdays."""
    j = _daily(clean_calendar).join(holiday_dates(holidays), F.col("date") == F.col("_hday"), "left")
    day_type = (F.when(F.col("_hday").isNotNull(), "holiday")
                .when(is_weekend("date"), "weekend").otherwise("weekday"))
    g = j.groupBy(day_type.alias("day_type")).agg(
        F.sum("rows").alias("rows"), F.sum("occupied_rows").alias("_occ"),
        F.sum("price_sum").alias("_ps"), F.sum("price_n").alias("_pn"))
    g = g.select("day_type", "rows", _rate(F.col("_occ"), F.col("rows")).alias("occupancy_rate"),
                 F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn")).alias("avg_price"))
    all_types = Window.partitionBy()
    wk_occ = F.max(F.when(F.col("day_type") == "weekday", F.col("occupancy_rate"))).over(all_types)
    wk_price = F.max(F.when(F.col("day_type") == "weekday", F.col("avg_price"))).over(all_types)
    return g.select("day_type", "rows", "occupancy_rate", "avg_price",
                    (F.col("occupancy_rate") - wk_occ).alias("occupancy_uplift_pts"),
                    F.when(wk_price != 0, 100 * (F.col("avg_price") / wk_price - 1)).alias("price_uplift_pct"))


def weekend_price_premium(clean_calendar: DataFrame, enriched: DataFrame) -> DataFrame:
    """Weekend against weekday mean calendar price per neighbourhood."""
    part = calendar_partials(clean_calendar, is_weekend("date").alias("weekend"))
    hoods = enriched.select(F.col("id").alias("_lid"), "neighbourhood_cleansed") \
        .where(F.col("neighbourhood_cleansed").isNotNull())
    j = part.join(hoods, F.col("listing_id") == F.col("_lid"))
    wk = F.col("weekend")
    g = j.groupBy("neighbourhood_cleansed").agg(
        F.sum(F.when(~wk, F.col("price_sum"))).alias("_dps"), F.sum(F.when(~wk, F.col("price_n"))).alias("_dpn"),
        F.sum(F.when(wk, F.col("price_sum"))).alias("_eps"), F.sum(F.when(wk, F.col("price_n"))).alias("_epn"))
    wd = F.when(F.col("_dpn") > 0, F.col("_dps") / F.col("_dpn"))
    we = F.when(F.col("_epn") > 0, F.col("_eps") / F.col("_epn"))
    return g.select("neighbourhood_cleansed", wd.alias("weekday_avg_price"),
                    we.alias("weekend_avg_price"),
                    F.when(wd != 0, 100 * (we / wd - 1)).alias("premium_pct"))


def calendar_price_profile(clean_calendar: DataFrame) -> DataFrame:
    """Priced days, min, exact median, mean and max calendar price per listing.

    The exact median keeps one (value, count) entry per distinct price of a
    listing and merges those maps across tasks, so a listing with many rows
    but few distinct prices stays cheap.
    """
    g = (clean_calendar.where(F.col("price").isNotNull())
         .groupBy("listing_id")
         .agg(F.count(F.lit(1)).alias("priced_days"), F.min("price").alias("min_price"),
              F.percentile("price", 0.5).alias("median_price"), F.avg("price").alias("avg_price"),
              F.max("price").alias("max_price")))
    return g.select("listing_id", "priced_days", "min_price", "median_price", "avg_price", "max_price")


def availability_consistency(clean_calendar: DataFrame, enriched: DataFrame) -> DataFrame:
    """Reported availability_365 against the calendar's distinct available days per listing."""
    per_day = (clean_calendar.groupBy("listing_id", "date")
               .agg(F.max(F.col("is_available").cast("int")).alias("_avail")))
    per_listing = per_day.groupBy(F.col("listing_id").alias("_lid")).agg(
        F.count("date").alias("calendar_days"),
        F.count_if(F.col("date").isNotNull() & (F.col("_avail") == 1)).alias("calendar_available_days"))
    j = enriched.select("id", "availability_365").join(per_listing, F.col("id") == F.col("_lid"))
    return j.select("id", F.col("availability_365").alias("reported"), "calendar_days",
                    "calendar_available_days",
                    (F.col("availability_365") - F.col("calendar_available_days")).alias("difference"))
