"""Official neighbourhoods for listings whose area is misspelt or missing."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.operators.nearby import PLACE, nearest_points, valid_position
from rentscope.session import written


@cache
def accented_letters() -> tuple[str, str]:
    """Letters that Unicode composes of a base letter and marks, and their base letters."""
    pairs = [(letter, parts[0]) for letter in map(chr, range(0x80, min(sys.maxunicode, 0xFFFF)))
             if (parts := unicodedata.normalize("NFD", letter)) != letter
             and all(map(unicodedata.combining, parts[1:])) and len(parts) > 1]
    return "".join(letter for letter, _ in pairs), "".join(base for _, base in pairs)


def simple_form(name: Column) -> Column:
    """``name`` in lower case, without accents, outer white space and repeated inner white space."""
    bare = F.regexp_replace(F.translate(F.lower(name), *accented_letters()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(bare, r"[\s\p{Z}]+", " "))


def candidates(name: Column, official: list[str]) -> Column:
    """Official names that ``name`` may stand for: by equal text, else by equal simple form, else by
    one character more, less or different, else all of them (also for NULL)."""
    known = F.array(*[F.struct(F.lit(n).alias("name"), simple_form(F.lit(n)).alias("simple")) for n in official])

    def those(fits) -> Column:
        return F.transform(F.filter(known, fits), lambda one: one["name"])

    same = those(lambda one: one["simple"] == simple_form(name))
    close = those(lambda one: F.levenshtein(one["simple"], simple_form(name), 1) == 1)
    every = F.array(*map(F.lit, official))
    return (F.when(name.isin(official), F.array(name)).when(F.size(same) > 0, same)
            .when(F.size(close) > 0, close).otherwise(every))


def official_neighbourhoods(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """The official name of each listing's neighbourhood and what settled it.

    ``listings`` has id, neighbourhood_cleansed, latitude and longitude, one row per id;
    ``neighbourhoods`` is the fixed list of official names. Where the text leaves several names, the
    nearest listing that bears one of them exactly decides. Names are matched row by row; only
    listings that need their location are joined with others.
    """
    official = [row[0] for row in neighbourhoods.select("neighbourhood").orderBy("neighbourhood").collect()]
    if not official:
        return listings.select("id", "neighbourhood_cleansed", F.lit(None).cast("string").alias("official_name"),
                               F.lit(None).cast("string").alias("matched_by"))
    # Different texts are few, and matching them is dear: each is matched once.
    names = listings.select("neighbourhood_cleansed").distinct()
    matched = written(names.withColumn("group", candidates(F.col("neighbourhood_cleansed"), official)), "area-names")
    text = F.col("neighbourhood_cleansed")
    known = listings.join(matched.withColumnRenamed("neighbourhood_cleansed", "_text"), text.eqNullSafe(F.col("_text")))
    known = written(known.select("id", text, "group", *PLACE), "named-listings")

    open_sets = matched.where(F.size("group") > 1).select("group").distinct()
    bearers = known.where(valid_position() & text.isin(official)).select("id", text.alias("name"), *PLACE)
    points = bearers.join(open_sets.withColumn("name", F.explode("group")), "name")
    doubtful = known.where(valid_position() & (F.size("group") > 1))
    near = nearest_points(doubtful, points, 1).select("group", *PLACE, F.get("nearest", F.lit(0))["id"].alias("_id"))
    placed = (doubtful.join(near, ["group", *PLACE]).select("id", "_id")
              .join(bearers.select(F.col("id").alias("_id"), F.col("name").alias("_name")), "_id").drop("_id"))
    name, is_open = F.col("official_name"), F.size("group") > 1
    return known.join(placed, "id", "left").withColumn(
        "official_name", F.when(is_open, F.col("_name")).otherwise(F.get("group", F.lit(0)))).select(
        "id", text, name, F.when(name.isNull(), None).when(name == text, "exact").when(is_open, "location")
        .otherwise("spelling").alias("matched_by"))
