"""Market reports over the enriched listings and the star schema.

All reports are grouped aggregates over listing-grain data; groups are
combined map-side, so a neighbourhood or host holding a large share of the
listings does not pile up in one task. Small dimension-sized results (a
handful of grades or categories) are combined with window functions over
those few rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope import rules as R
from rentscope.functions import (
    availability_points, half_even, occupancy_points, parse_date, price_points, price_segment,
    rating_points,
)

GRADE_ORDER = [(gid, name) for gid, name, _, _, _ in R.INVESTMENT_GRADES]


def _div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises)."""
    return F.when(den != 0, num / den)


def _pct_over(value: Column, base: Column) -> Column:
    """100 * (value / base - 1), NULL when base is 0 or NULL."""
    return F.when(base != 0, 100 * (value / base - 1))


def snapped_half_even(mean: Column) -> Column:
    """mean * 100 snapped to 6 decimals, rounded half to even, divided by 100."""
    return F.rint((mean * 100).cast("decimal(28,6)").cast("double")) / 100


def top_neighbourhoods(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k neighbourhoods with the highest mean monthly revenue (ties by name)."""
    g = (enriched.where(F.col("neighbourhood_cleansed").isNotNull())
         .groupBy("neighbourhood_cleansed")
         .agg(snapped_half_even(F.avg("estimated_monthly_revenue")).alias("avg_monthly_revenue"),
              snapped_half_even(F.avg("price")).alias("avg_price"),
              snapped_half_even(F.avg("occupancy_rate")).alias("avg_occupancy")))
    order = [F.col("avg_monthly_revenue").desc(), F.col("neighbourhood_cleansed").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "neighbourhood_cleansed", "avg_monthly_revenue", "avg_price", "avg_occupancy")


def market_metrics(enriched: DataFrame) -> DataFrame:
    """One row of unrounded market means."""
    return enriched.agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg("occupancy_rate").alias("avg_occupancy"),
        F.avg("estimated_monthly_revenue").alias("avg_monthly_revenue"),
        F.avg("investment_score").alias("avg_investment_score"),
        F.avg("total_review_count").alias("avg_review_count"))


def grade_distribution(enriched: DataFrame) -> DataFrame:
    """Listings per left-closed grade band, four rows, zeros included."""
    s = F.col("investment_score")
    counts = enriched.agg(
        F.count_if(s >= 80).alias("g1"), F.count_if((s >= 60) & (s < 80)).alias("g2"),
        F.count_if((s >= 40) & (s < 60)).alias("g3"),
        F.count_if(~((s >= 40).eqNullSafe(True))).alias("g4"))
    return counts.select(F.expr(
        "stack(4, 'Excellent', g1, 'Good', g2, 'Fair', g3, 'Poor', g4) AS (grade_name, listings)"))


def etl_run_summary(enriched: DataFrame, run_at: Column) -> DataFrame:
    """One-row run summary: count, 'R'-formatted mean price, means, top neighbourhood."""
    top = top_neighbourhoods(enriched, 1).select("neighbourhood_cleansed").scalar()
    return enriched.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("price").alias("_p"), F.avg("occupancy_rate").alias("_o"),
        F.avg("investment_score").alias("_s")).select(
        run_at.cast("timestamp").alias("run_at"),
        "total_listings",
        F.concat(F.lit("R"), F.format_number(F.rint("_p"), 0)).alias("avg_price"),
        half_even(F.col("_o"), 1).alias("avg_occupancy"),
        half_even(F.col("_s"), 1).alias("avg_investment_score"),
        top.alias("top_neighbourhood"))


def dashboard_kpis(fact: DataFrame, target: int = R.DASHBOARD_TARGET_SCORE) -> DataFrame:
    """Numeric headline row of the dashboard with the gap to the target score."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("price").alias("avg_daily_rate"),
        F.avg("occupancy_rate").alias("avg_occupancy"),
        F.count_if(F.col("investment_score") >= R.HIGH_POTENTIAL_SCORE).alias("high_potential"),
        F.avg("investment_score").alias("avg_investment_score")).select(
        "total_listings", "avg_daily_rate", "avg_occupancy", "high_potential",
        "avg_investment_score", F.lit(target).cast("bigint").alias("target_score"),
        (F.col("avg_investment_score") - target).alias("score_gap"))


def grade_share(fact: DataFrame, dim_grade: DataFrame) -> DataFrame:
    """Listings and share of all fact rows per grade, all grades shown."""
    counts = fact.groupBy(F.col("grade_id").alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    total = fact.agg(F.count(F.lit(1))).scalar()
    j = dim_grade.join(counts, F.col("grade_id") == F.col("_g"), "left")
    listings = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return j.select("grade_id", "grade_name", "recommendation", listings.alias("listings"),
                    F.coalesce(_div(100 * listings, total), F.lit(0.0)).alias("share_pct"))


def price_occupancy_curve(fact: DataFrame, width: float = 500) -> DataFrame:
    """Listings, mean occupancy and mean revenue per price bin of the given width."""
    bin_start = (F.floor(F.col("price") / width) * width).cast("double")
    return (fact.groupBy(bin_start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("occupancy_rate").alias("avg_occupancy"),
                 F.avg("estimated_monthly_revenue").alias("avg_monthly_revenue")))


def room_type_performance(fact: DataFrame, dim_property_type: DataFrame) -> DataFrame:
    """Mean monthly revenue per room category and its ratio to the Private Room mean."""
    j = fact.join(dim_property_type.select("property_type_id", "category"), "property_type_id")
    g = j.groupBy("category").agg(F.count(F.lit(1)).alias("listings"),
                                  F.avg("estimated_monthly_revenue").alias("avg_monthly_revenue"))
    private = F.max(F.when(F.col("category") == "Private Room", F.col("avg_monthly_revenue"))) \
        .over(Window.partitionBy())
    return g.select("category", "listings", "avg_monthly_revenue",
                    _div(F.col("avg_monthly_revenue"), private).alias("ratio_to_private_room"))


def projected_roi(monthly: Column, price: Column) -> Column:
    """Unrounded annual revenue over a year of nights at the price, in percent; NULL at price 0."""
    return _div(monthly * R.MONTHS_PER_YEAR, price * R.DAYS_PER_YEAR) * 100


def neighbourhood_vs_market(fact: DataFrame, dim_neighbourhood: DataFrame) -> DataFrame:
    """Neighbourhood mean revenue and ROI against the market means, in percent.

    One aggregate per neighbourhood id (the NULL id included) carries sums
    and counts; the market means are window totals over those few rows, so
    the fact is read once.
    """
    roi = projected_roi(F.col("estimated_monthly_revenue"), F.col("price"))
    g = fact.groupBy("neighbourhood_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("estimated_monthly_revenue").alias("_rs"), F.count("estimated_monthly_revenue").alias("_rn"),
        F.sum(roi).alias("_os"), F.count(roi).alias("_on"))
    market = Window.partitionBy()
    m_rev = F.sum("_rs").over(market) / F.sum("_rn").over(market)
    m_roi = F.sum("_os").over(market) / F.sum("_on").over(market)
    avg_rev = F.col("_rs") / F.col("_rn")
    avg_roi = F.when(F.col("_on") > 0, F.col("_os") / F.col("_on"))
    with_market = g.select("neighbourhood_id", "listings", avg_rev.alias("avg_monthly_revenue"),
                           avg_roi.alias("avg_roi"), m_rev.alias("_m_rev"), m_roi.alias("_m_roi"))
    j = with_market.join(dim_neighbourhood.select("neighbourhood_id", "neighbourhood_name"), "neighbourhood_id")
    return j.select("neighbourhood_name", "listings", "avg_monthly_revenue",
                    _pct_over(F.col("avg_monthly_revenue"), F.col("_m_rev")).alias("revenue_vs_market_pct"),
                    "avg_roi", _pct_over(F.col("avg_roi"), F.col("_m_roi")).alias("roi_vs_market_pct"))


def host_portfolio(enriched: DataFrame) -> DataFrame:
    """Per host: listings, neighbourhoods, total revenue, mean score, high-potential count."""
    return enriched.groupBy("host_id").agg(
        F.min_by("host_name", "id").alias("host_name"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("neighbourhood_cleansed").alias("neighbourhoods"),
        F.sum("estimated_monthly_revenue").alias("total_monthly_revenue"),
        F.avg("investment_score").alias("avg_investment_score"),
        F.count_if(F.col("investment_score") >= R.HIGH_POTENTIAL_SCORE).alias("high_potential"))


def top_investments_by_neighbourhood(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The k best-scoring listings of every neighbourhood.

    ``row_number() <= k`` lets Spark keep only k rows per group on each side
    of the shuffle, so a large neighbourhood sends k rows per task, not all.
    """
    w = Window.partitionBy("neighbourhood_cleansed").orderBy(
        F.col("investment_score").desc(), F.col("estimated_monthly_revenue").desc(), F.col("id").asc())
    ranked = (enriched.where(F.col("neighbourhood_cleansed").isNotNull())
              .select("neighbourhood_cleansed", "id", "name", "investment_score",
                      "estimated_monthly_revenue", "price")
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= k).select(
        "neighbourhood_cleansed", F.col("rank").cast("int"), "id", "name", "investment_score",
        "estimated_monthly_revenue", "price")


def neighbourhood_grade_matrix(fact: DataFrame, dim_neighbourhood: DataFrame,
                               dim_grade: DataFrame) -> DataFrame:
    """Listings per (neighbourhood, grade) for all four grades, zeros included.

    Grades become columns of one conditional aggregate (a pivot with fixed
    values), then rows again; no neighbourhood-by-grade cross product is built.
    """
    j = fact.join(dim_neighbourhood.select("neighbourhood_id", "neighbourhood_name"), "neighbourhood_id")
    wide = j.groupBy("neighbourhood_name").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("grade_id") == gid).alias(f"_g{gid}") for gid, _ in GRADE_ORDER])
    names = dim_grade.select("grade_id", "grade_name")
    stacked = wide.select("neighbourhood_name", "_total", F.expr(
        f"stack({len(GRADE_ORDER)}, " + ", ".join(f"{gid}L, _g{gid}" for gid, _ in GRADE_ORDER)
        + ") AS (_gid, listings)"))
    out = stacked.join(names, F.col("_gid") == F.col("grade_id"))
    return out.select("neighbourhood_name", "grade_name", F.col("listings").cast("bigint"),
                      (100 * F.col("listings") / F.col("_total")).alias("share_pct"))


def segment_room_matrix(fact: DataFrame, dim_property_type: DataFrame) -> DataFrame:
    """Listings, mean occupancy and revenue per (price segment, room category)."""
    j = fact.join(dim_property_type.select("property_type_id", "category"), "property_type_id")
    return (j.groupBy(price_segment("price").alias("price_segment"), "category")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("occupancy_rate").alias("avg_occupancy"),
                 F.avg("estimated_monthly_revenue").alias("avg_monthly_revenue")))


def listing_density(enriched: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listings per square kilometre for every official neighbourhood (exact name match)."""
    g = (enriched.where(F.col("neighbourhood_cleansed").isNotNull())
         .groupBy(F.col("neighbourhood_cleansed").alias("_n"))
         .agg(F.count(F.lit(1)).alias("_cnt"), F.avg("estimated_monthly_revenue").alias("_rev")))
    j = neighbourhoods.join(g, F.col("neighbourhood") == F.col("_n"), "left")
    listings = F.coalesce(F.col("_cnt"), F.lit(0)).cast("bigint")
    return j.select("neighbourhood", "neighbourhood_group", "area_km2", listings.alias("listings"),
                    _div(listings.cast("double"), F.col("area_km2")).alias("listings_per_km2"),
                    F.col("_rev").alias("avg_monthly_revenue"))


def superhost_performance(enriched: DataFrame) -> DataFrame:
    """Means per host_is_superhost value as delivered (NULL is its own group)."""
    return enriched.groupBy("host_is_superhost").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("occupancy_rate").alias("avg_occupancy"),
        F.avg("estimated_monthly_revenue").alias("avg_monthly_revenue"),
        F.avg("review_scores_rating").alias("avg_rating"),
        F.avg("investment_score").alias("avg_investment_score"))


def amenity_revenue(enriched: DataFrame) -> DataFrame:
    """Per amenity: listings offering it, mean occupancy and revenue, share of all listings."""
    total = enriched.agg(F.count(F.lit(1))).scalar()
    items = F.array_distinct(F.filter("amenities", lambda a: a.isNotNull()))
    rows = enriched.select(F.explode(items).alias("amenity"), "occupancy_rate",
                           "estimated_monthly_revenue")
    g = rows.groupBy("amenity").agg(F.count(F.lit(1)).alias("listings"),
                                    F.avg("occupancy_rate").alias("avg_occupancy"),
                                    F.avg("estimated_monthly_revenue").alias("avg_monthly_revenue"))
    return g.select("amenity", "listings", "avg_occupancy", "avg_monthly_revenue",
                    _div(100 * F.col("listings"), total).alias("share_pct"))


def score_factor_breakdown(scored: DataFrame, rules: R.ScoreRules = R.DEFAULT_RULES) -> DataFrame:
    """Listings and mean total score per (factor, points band) of the investment score."""
    pts = scored.select(
        "investment_score",
        price_points("price", rules).alias("p"), occupancy_points("occupancy_rate", rules).alias("o"),
        rating_points("review_scores_rating", rules).alias("r"),
        availability_points("availability_365", rules).alias("a"))
    long = pts.select("investment_score", F.expr(
        "stack(4, 'price', p, 'occupancy', o, 'rating', r, 'availability', a) AS (factor, points)"))
    return (long.groupBy("factor", F.col("points").cast("int").alias("points"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("investment_score").alias("avg_investment_score")))


def review_count_consistency(enriched: DataFrame) -> DataFrame:
    """Reported number_of_reviews against the deduplicated reviews delivered."""
    return enriched.select(
        "id", F.col("number_of_reviews").alias("reported"),
        F.col("total_review_count").alias("delivered"),
        (F.col("number_of_reviews") - F.col("total_review_count")).alias("difference"))


def listing_review_recency(enriched: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """First and last review per listing and days from the last review to the scrape."""
    span = (clean_reviews.where(F.col("date").isNotNull())
            .groupBy(F.col("listing_id").alias("_rid"))
            .agg(F.min("date").alias("first_review_date"), F.max("date").alias("last_review_date")))
    j = enriched.select("id", "total_review_count", "last_scraped").join(
        span, F.col("id") == F.col("_rid"), "left")
    return j.select(
        "id", F.col("total_review_count").alias("reviews"), "first_review_date", "last_review_date",
        F.datediff(parse_date("last_scraped"), F.col("last_review_date")).cast("int")
        .alias("days_since_last_review"))


def stay_band(minimum_nights: Column) -> Column:
    """Minimum-stay band of a listing; NULL is 'unknown'."""
    m = minimum_nights
    return (F.when(m.isNull(), "unknown").when(m <= 1, "1 night").when(m <= 3, "2-3 nights")
            .when(m <= 6, "4-6 nights").when(m <= 29, "7-29 nights").otherwise("30+ nights"))


def minimum_stay_performance(enriched: DataFrame) -> DataFrame:
    """Occupancy, revenue, score and high-potential count per minimum-stay band."""
    return enriched.groupBy(stay_band(F.col("minimum_nights")).alias("stay_band")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("occupancy_rate").alias("avg_occupancy"),
        F.avg("estimated_monthly_revenue").alias("avg_monthly_revenue"),
        F.avg("investment_score").alias("avg_investment_score"),
        F.count_if(F.col("investment_score") >= R.HIGH_POTENTIAL_SCORE).alias("high_potential"))


def review_velocity(enriched: DataFrame, clean_reviews: DataFrame, days: int = 365) -> DataFrame:
    """Reviews of each listing in the ``days`` up to its scrape date, and their share of all.

    Reviews are first counted per (listing, date), so a listing with very
    many reviews meets the listings table as one row per review day.
    """
    per_day = (clean_reviews.where(F.col("date").isNotNull())
               .groupBy(F.col("listing_id").alias("_rid"), F.col("date").alias("_d"))
               .agg(F.count(F.lit(1)).alias("_n")))
    scraped = enriched.select("id", "total_review_count", parse_date("last_scraped").alias("_scrape"))
    j = scraped.join(per_day, F.col("id") == F.col("_rid"), "left")
    recent = (F.col("_d") > F.date_sub("_scrape", days)) & (F.col("_d") <= F.col("_scrape"))
    g = j.groupBy("id", "total_review_count").agg(
        F.coalesce(F.sum(F.when(recent, F.col("_n"))), F.lit(0)).cast("bigint").alias("recent_reviews"))
    return g.select("id", F.col("total_review_count").alias("reviews"), "recent_reviews",
                    _div(F.col("recent_reviews").cast("double"), F.col("total_review_count"))
                    .alias("recent_share"))
