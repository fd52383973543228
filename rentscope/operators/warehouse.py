"""Star schema: dimensions, fact table, date dimension and constraint checks.

Dimension ids are stable across loads: a load adds only names not yet
present and numbers them after the current maximum, in ascending code-point
order of the name. The numbering window only sees the new distinct names of
a dimension, never listing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope import rules as R
from rentscope.functions import grade_id, is_weekend, parse_date, room_category

NEIGHBOURHOOD_SCHEMA = T.StructType([
    T.StructField("neighbourhood_id", T.LongType()),
    T.StructField("neighbourhood_name", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("price_multiplier", T.DecimalType(3, 2)),
    T.StructField("created_at", T.TimestampType()),
])
PROPERTY_TYPE_SCHEMA = T.StructType([
    T.StructField("property_type_id", T.LongType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("typical_guests", T.IntegerType()),
])
GRADE_SCHEMA = T.StructType([
    T.StructField("grade_id", T.LongType()),
    T.StructField("grade_name", T.StringType()),
    T.StructField("score_min", T.IntegerType()),
    T.StructField("score_max", T.IntegerType()),
    T.StructField("recommendation", T.StringType()),
])

FACT_COLUMNS = (
    "listing_id", "neighbourhood_id", "property_type_id", "grade_id", "name", "host_id",
    "latitude", "longitude", "accommodates", "bedrooms", "bathrooms", "price",
    "minimum_nights", "maximum_nights", "number_of_reviews", "review_scores_rating",
    "availability_365", "occupancy_rate", "estimated_monthly_revenue",
    "estimated_annual_revenue", "investment_score", "total_review_count", "reviews_per_month",
)

# Declared decimal (precision, scale) of fact measures, checked by constraint_check.
FACT_DECIMALS = (
    ("latitude", 10, 8), ("longitude", 11, 8), ("bathrooms", 3, 1), ("price", 10, 2),
    ("review_scores_rating", 3, 2), ("occupancy_rate", 5, 2),
    ("estimated_monthly_revenue", 12, 2), ("estimated_annual_revenue", 12, 2),
    ("investment_score", 5, 2), ("reviews_per_month", 5, 2),
)
# Declared maximum text length of each dimension's natural key.
NAME_LENGTHS = {"dim_neighbourhood": ("neighbourhood_name", 200),
                "dim_property_type": ("room_type", 50),
                "dim_investment_grade": ("grade_name", 20)}


def _timestamp(load_time) -> Column:
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, Column):
        return load_time.cast("timestamp")
    return F.lit(load_time).cast("timestamp")


def number_new_members(candidates: DataFrame, name: str, id_col: str,
                       existing: DataFrame | None) -> DataFrame:
    """Distinct non-NULL ``name`` values not in ``existing``, numbered after its max id."""
    names = candidates.where(F.col(name).isNotNull()).select(name).distinct()
    start = F.lit(0).cast("bigint")
    if existing is not None:
        names = names.join(existing.select(name), name, "left_anti")
        start = F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0)).cast("bigint")
    order = Window.orderBy(name)
    return names.select((F.row_number().over(order) + start).cast("bigint").alias(id_col), name)


def dim_neighbourhood_members(enriched: DataFrame, existing: DataFrame | None = None,
                              load_time=None) -> DataFrame:
    """New members of the neighbourhood dimension for this load."""
    cand = enriched.select(F.col("neighbourhood_cleansed").alias("neighbourhood_name"))
    new = number_new_members(cand, "neighbourhood_name", "neighbourhood_id", existing)
    return new.select(
        "neighbourhood_id", "neighbourhood_name",
        F.lit(None).cast("string").alias("area"),
        F.lit(None).cast("decimal(3,2)").alias("price_multiplier"),
        _timestamp(load_time).alias("created_at"))


def dim_property_type_members(enriched: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New members of the property-type dimension, classified into a room category."""
    new = number_new_members(enriched.select("room_type"), "room_type", "property_type_id", existing)
    return new.select("property_type_id", "room_type",
                      room_category("room_type").alias("category"),
                      F.lit(None).cast("int").alias("typical_guests"))


def dim_investment_grade(spark: SparkSession) -> DataFrame:
    """The four fixed investment grades."""
    return spark.createDataFrame(list(R.INVESTMENT_GRADES), GRADE_SCHEMA)


def fact_listings(enriched: DataFrame, dim_n: DataFrame, dim_p: DataFrame) -> DataFrame:
    """One fact row per enriched listing with dimension keys, grade and annual revenue.

    Keys are resolved by exact text; a NULL or unmatched text leaves a NULL id.
    The dimensions are small: the planner broadcasts them when their
    measured size allows and falls back to a shuffle join otherwise.
    """
    n = dim_n.select(F.col("neighbourhood_id"), F.col("neighbourhood_name").alias("_n_name"))
    p = dim_p.select(F.col("property_type_id"), F.col("room_type").alias("_p_name"))
    j = (enriched
         .join(n, F.col("neighbourhood_cleansed") == F.col("_n_name"), "left")
         .join(p, F.col("room_type") == F.col("_p_name"), "left"))
    return j.select(
        F.col("id").alias("listing_id"), "neighbourhood_id", "property_type_id",
        grade_id("investment_score").alias("grade_id"),
        "name", "host_id", "latitude", "longitude", "accommodates", "bedrooms", "bathrooms",
        "price", "minimum_nights", "maximum_nights", "number_of_reviews",
        "review_scores_rating", "availability_365", "occupancy_rate",
        "estimated_monthly_revenue",
        (F.col("estimated_monthly_revenue") * R.MONTHS_PER_YEAR).alias("estimated_annual_revenue"),
        "investment_score", "total_review_count", "reviews_per_month")


def dim_date(clean_calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest valid calendar date.

    The day sequence is generated from the two bounds of a one-row aggregate,
    so its size depends on the date span, not on the calendar's rows.
    """
    bounds = clean_calendar.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_id"))
    hol = holidays.select(parse_date("date").alias("_hday")).where(F.col("_hday").isNotNull()).distinct()
    j = days.join(hol, F.col("date_id") == F.col("_hday"), "left")
    return j.select(
        "date_id",
        F.year("date_id").cast("int").alias("year"),
        F.quarter("date_id").cast("int").alias("quarter"),
        F.month("date_id").cast("int").alias("month"),
        F.date_format("date_id", "MMMM").alias("month_name"),
        F.weekofyear("date_id").cast("int").alias("week"),
        F.dayofmonth("date_id").cast("int").alias("day_of_month"),
        F.date_format("date_id", "EEEE").alias("day_name"),
        is_weekend("date_id").alias("is_weekend"),
        F.col("_hday").isNotNull().alias("is_holiday"))


def constraint_check(dim_n: DataFrame, dim_p: DataFrame, dim_g: DataFrame,
                     fact: DataFrame) -> DataFrame:
    """Violations of the declared warehouse constraints per (table_name, rule).

    Uniqueness counts the extra copies of a non-NULL value (the rows a unique
    index would reject); NULL breaks only not-null rules. Foreign keys count
    non-NULL keys with no dimension member (anti joins on the key).
    """
    def dim_rules(df: DataFrame, table: str, id_col: str) -> DataFrame:
        name, max_len = NAME_LENGTHS[table]
        stats = df.agg(
            (F.count(id_col) - F.count_distinct(id_col)).alias("id_unique"),
            F.count_if(F.col(name).isNull()).alias("name_not_null"),
            (F.count(name) - F.count_distinct(name)).alias("name_unique"),
            F.count_if(F.length(name) > max_len).alias("name_length"))
        return stats.select(F.expr(
            "stack(4, 'id_unique', id_unique, 'name_not_null', name_not_null, "
            "'name_unique', name_unique, 'name_length', name_length) AS (rule, violations)"
        )).select(F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint"))

    int32 = (F.lit(-(2 ** 31)), F.lit(2 ** 31 - 1))
    fact_stats = fact.agg(
        (F.count("listing_id") - F.count_distinct("listing_id")).alias("listing_id_unique"),
        F.count_if(~F.col("listing_id").between(*int32)).alias("listing_id_int32"),
        F.count_if(~F.col("host_id").between(*int32)).alias("host_id_int32"),
        *[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({p},{s})").isNull())
          .alias(f"{c}_range") for c, p, s in FACT_DECIMALS])
    names = ["listing_id_unique", "listing_id_int32", "host_id_int32"] + [f"{c}_range" for c, _, _ in FACT_DECIMALS]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    fact_rows = fact_stats.select(F.expr(f"stack({len(names)}, {stack}) AS (rule, violations)"))

    def fk(col: str, dim: DataFrame, key: str, rule: str) -> DataFrame:
        orphans = (fact.where(F.col(col).isNotNull()).select(F.col(col).alias("_k"))
                   .join(dim.select(F.col(key).alias("_k")), "_k", "left_anti"))
        return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(rule).alias("rule"), "violations")

    fact_all = (fact_rows
                .unionByName(fk("neighbourhood_id", dim_n, "neighbourhood_id", "fk_neighbourhood"))
                .unionByName(fk("property_type_id", dim_p, "property_type_id", "fk_property_type"))
                .unionByName(fk("grade_id", dim_g, "grade_id", "fk_grade"))
                .select(F.lit("fact_listings").alias("table_name"), "rule",
                        F.col("violations").cast("bigint")))
    return (dim_rules(dim_n, "dim_neighbourhood", "neighbourhood_id")
            .unionByName(dim_rules(dim_p, "dim_property_type", "property_type_id"))
            .unionByName(dim_rules(dim_g, "dim_investment_grade", "grade_id"))
            .unionByName(fact_all))


def warehouse_row_counts(fact: DataFrame, dim_n: DataFrame, dim_p: DataFrame,
                         dim_g: DataFrame) -> DataFrame:
    """One verification row with the row count of the fact and of each dimension."""
    def n(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()
    return fact.agg(F.count(F.lit(1)).alias("fact_rows")).select(
        "fact_rows", n(dim_n).alias("dim_neighborhoods"),
        n(dim_p).alias("dim_property_types"), n(dim_g).alias("dim_grades"))
