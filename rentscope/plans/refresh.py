"""The recurring job: each new scrape is merged into one lasting store.

The store keeps the current listings, the neighbourhood dimension and the fact
table. A load writes all three anew and switches to them at once, so it can be
stopped or repeated at any time: the store then holds what it held before, or
the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import grade_id, parse_money
from rentscope.operators import cleaning, metrics, warehouse
from rentscope.plans.delivery import Delivery
from rentscope.session import dataset_root, written
from rentscope.sources.store import Load, TableStore
from rentscope.sources.tables import DELIVERY

# Folder of the store that all scrapes share; without it every input folder has a store of its own.
STORE_SETTING = "rentscope.store.dir"


def merged_listings(current: DataFrame | None, scrape: DataFrame) -> DataFrame:
    """Current listings after a newer scrape: its last row per id, and the listings it lacks."""
    incoming = cleaning.last_in_file_order(scrape, "id").drop(DELIVERY)
    if current is None:
        return incoming
    return current.join(incoming.select("id"), "id", "left_anti").unionByName(incoming, allowMissingColumns=True)


def grown_dimension(current: DataFrame | None, listings: DataFrame) -> DataFrame:
    """Neighbourhood ids after a load: known texts keep theirs, new ones follow the highest."""
    names = listings.select(F.col("neighbourhood_cleansed").alias("neighbourhood_name"))
    new = warehouse.number_new_members(names, "neighbourhood_name", "neighbourhood_id", current)
    return new if current is None else current.unionByName(new)


def scored_fact(scored: DataFrame, dimension: DataFrame, before: DataFrame | None) -> DataFrame:
    """One row per cleaned listing with its score, and the one it had after the load before."""
    fact = scored.join(dimension, F.col("neighbourhood_cleansed") == F.col("neighbourhood_name"), "left")
    if before is None:
        previous = F.lit(None).cast("bigint")
    else:
        fact = fact.join(before.select(F.col("listing_id").alias("_id"), F.col("investment_score").alias("_score")),
                         F.col("id") == F.col("_id"), "left")
        previous = F.col("_score")
    return fact.select(F.col("id").alias("listing_id"), "neighbourhood_id", "last_scraped", "price", "occupancy_rate",
                       "investment_score", grade_id("investment_score").alias("grade_id"),
                       previous.alias("previous_score"))


def load_scrape(store: TableStore, scrape: DataFrame, occupancy: DataFrame, label: str) -> Load:
    """Merge one scrape (raw listings with delivery order) into ``store``.

    ``label`` is the scrape's date. Scrapes are loaded in ascending order; loading the last one
    again puts its rows in their own place; previous scores stay those of the scrape before it.
    """
    loads = store.loads()
    if loads and label < loads[-1].label:
        raise ValueError(f"scrape {label} is older than the last one loaded, {loads[-1].label}")
    last = loads[-1] if loads else None
    earlier = next((load for load in reversed(loads) if load.label < label), None)

    def known(name: str, load: Load | None = last) -> DataFrame | None:
        return store.table(name, load) if load else None

    listings = store.write("listings", merged_listings(known("listings"), scrape))
    cleaned = cleaning.trim_listings(store.read(listings).withColumn("price", parse_money("price")))
    scored = store.write("scored", metrics.score_listings(cleaned, occupancy).select(
        "id", "neighbourhood_cleansed", "last_scraped", "price", "occupancy_rate", "investment_score"))
    dimension = store.write("dim_neighbourhood", grown_dimension(known("dim_neighbourhood"), store.read(scored)))
    fact = store.write("fact_listings", scored_fact(store.read(scored), store.read(dimension),
                                                    known("fact_listings", earlier)))
    return store.record({"listings": listings, "dim_neighbourhood": dimension, "fact_listings": fact}, label)


def scrape_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every scrape of a delivery that the store lacks, oldest first; returns the fact table.

    The last scrape loaded is loaded again if the delivery holds it, for it may have been completed.
    """
    delivery = Delivery(spark, data_dir)
    store = TableStore(spark, spark.conf.get(STORE_SETTING, None) or f"{dataset_root(spark, data_dir)}/store")
    last = store.latest()
    # One value per scrape.
    scrapes = sorted(row[0] for row in delivery.raw_listings.select("last_scraped").distinct().collect())
    occupancy = written(delivery.occupancy, "occupancy")
    for label in scrapes:
        if last is None or label >= last.label:
            load_scrape(store, delivery.raw_listings.where(F.col("last_scraped") == label), occupancy, label)
    return store.table("fact_listings")
