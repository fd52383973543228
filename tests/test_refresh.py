"""The lasting store: stopped and repeated loads, ids over several deliveries, results held while loading."""

import pytest
from pyspark.sql import functions as F

from rentscope.plans import refresh
from rentscope.sources.tables import read_raw

COLUMNS = "id long, last_scraped string, neighbourhood_cleansed string, price string, review_scores_rating double, " \
          "availability_365 long, room_type string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def scrapes(spark, tmp_path):
    """Three invented scrapes: a listing leaves, one comes, one changes price and area, one is repeated."""
    data = {
        "2026-01-01": [(1, "$900", "Bay"), (2, "$1,000", "Cape"), (3, "$50", None)],
        "2026-02-01": [(2, "$5,000", "Cape"), (2, "$100", "Alp"), (4, "$700", "Bay"), (5, "on request", "Zoo")],
        "2026-03-01": [(5, "$100", "Dune"), (1, "$900", "Bay")],
    }
    frames = {}
    for day, listings in data.items():
        folder = tmp_path / day
        (spark.createDataFrame([(i, day, area, price, 4.9, 150, "Private room") for i, price, area in listings], COLUMNS)
         .coalesce(1).write.parquet(str(folder / "listings.parquet")))
        frames[day] = read_raw(spark, str(folder), "listings")
    return frames


@pytest.fixture()
def occupancy(spark):
    return spark.createDataFrame([(1, 80.0), (2, 10.0)], "listing_id long, occupancy_rate double")


def test_every_scrape_of_a_delivery_is_loaded(spark, data_root, fresh_output):
    data = f"{data_root}/odd"
    fact = refresh.scrape_refresh(spark, data)
    before = rows(fact)
    assert rows(refresh.scrape_refresh(spark, data)) == before
    raw = read_raw(spark, data, "listings")
    assert fact.agg(F.max("last_scraped")).first()[0] == raw.agg(F.max("last_scraped")).first()[0]
    assert fact.count() == fact.select("listing_id").distinct().count() > 0
