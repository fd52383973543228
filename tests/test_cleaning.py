"""Cleaning rules on small hand-made deliveries, including several files and odd rows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rentscope.operators import cleaning, metrics
from rentscope.sources.tables import read_raw, with_input_order

LISTING_DDL = ("id bigint, last_scraped string, price string, review_scores_rating double, "
               "availability_365 bigint, neighbourhood_cleansed string, room_type string, bedrooms double")


def write_parts(spark, folder, table, parts, ddl):
    """Write one raw table as several Parquet files inside ``<folder>/<table>.parquet``."""
    target = Path(folder) / f"{table}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    for i, rows in enumerate(parts):
        frame = spark.createDataFrame(rows, ddl).toPandas()
        pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), target / f"part-{i:03d}.parquet")


def test_first_row_in_file_order_across_files(spark, tmp_path):
    parts = [
        [(1, "2026-06-29", "$100.00", None, 10, "A", "Private room", None),
         (2, "2026-06-29", "$200.00", 4.5, 10, "A", "Private room", 1.0)],
        [(1, "2026-03-27", "$999.00", 4.9, 10, "B", "Shared room", 2.0),
         (3, "2026-06-29", "on request", 4.0, 10, "A", "Private room", 1.0)],
    ]
    write_parts(spark, tmp_path, "listings", parts, LISTING_DDL)
    raw = read_raw(spark, str(tmp_path), "listings")
    ordered = with_input_order(raw).orderBy("input_order").select("id", "input_order").collect()
    assert [r["input_order"] for r in ordered] == [0, 1, 2, 3]
    assert [r["id"] for r in ordered] == [1, 2, 1, 3]
    deduped = {r["id"]: r for r in cleaning.dedup_listings(raw).collect()}
    assert deduped[1]["price"] == 100.0 and deduped[1]["neighbourhood_cleansed"] == "A"
    assert deduped[3]["price"] is None


def test_price_cap_matches_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    prices = list(rng.integers(1, 60, size=257).astype(float) * 50.0) + [None, None]
    df = spark.createDataFrame([(float(p) if p is not None else None,) for p in prices], "price double")
    got = cleaning.price_cap_stats(df).first()
    values = np.sort(np.array([p for p in prices if p is not None]))
    h = 0.99 * (len(values) - 1)
    lo = int(np.floor(h))
    expected = values[lo] + (h - lo) * (values[lo + 1] - values[lo])
    assert got["priced_rows"] == len(values)
    assert got["price_cap"] == expected


def test_price_cap_exact_with_negative_zero_and_extreme_prices(spark):
    rng = np.random.default_rng(11)
    values = list(np.round(rng.lognormal(7, 1.5, 2000), 2)) + [-5.0, -0.01, -1e6, 0.0, 0.0, 1e12, 3.5e9]
    values += list(-np.round(rng.lognormal(3, 2, 300), 2))
    df = spark.createDataFrame([(float(v),) for v in values], "price double")
    for q in (0.99, 0.5, 0.01, 1.0, 0.0):
        got = cleaning.price_cap_stats(df, q).first()["price_cap"]
        ordered = np.sort(np.array(values))
        h = q * (len(ordered) - 1)
        lo = int(np.floor(h))
        want = ordered[lo] if h == lo else ordered[lo] + (h - lo) * (ordered[lo + 1] - ordered[lo])
        assert got == want, (q, got, want)


def test_price_cap_of_one_price_and_of_none(spark):
    one = spark.createDataFrame([(7.0,), (None,)], "price double")
    assert cleaning.price_cap_stats(one).first()["price_cap"] == 7.0
    none = spark.createDataFrame([(None,)], "price double")
    row = cleaning.price_cap_stats(none).first()
    assert row["priced_rows"] == 0 and row["price_cap"] is None


def test_clean_listings_drops_null_and_capped_prices_and_fills(spark, tmp_path):
    rows = [(i, "2026-06-29", f"${i * 10}.00", None if i % 3 else 4.5, 100, "A", "Private room", None)
            for i in range(1, 301)]
    rows += [(1000, "2026-06-29", None, 4.0, 100, "A", "Private room", 1.0),
             (1001, "2026-06-29", "$0.00", 4.0, 100, "A", "Private room", 1.0),
             (1002, "2026-06-29", "-5", 4.0, 100, "A", "Private room", 1.0)]
    write_parts(spark, tmp_path, "listings", [rows], LISTING_DDL)
    out = cleaning.clean_listings(read_raw(spark, str(tmp_path), "listings"))
    ids = {r["id"] for r in out.collect()}
    assert 1000 not in ids and 1001 in ids and 1002 in ids
    assert 300 not in ids and 290 in ids
    assert out.where(F.col("review_scores_rating").isNull() | F.col("bedrooms").isNull()).count() == 0
    assert "_delivery" not in out.columns


def test_occupancy_counts_every_row_and_only_exact_t_is_available(spark):
    cal = spark.createDataFrame(
        [(1, "t"), (1, "f"), (1, "T"), (1, None), (1, " t"), (1, "t"), (2, "t")],
        "listing_id bigint, available string")
    occ = {r["listing_id"]: r["occupancy_rate"] for r in metrics.listing_occupancy(cal).collect()}
    assert occ[1] == 4 / 6 * 100 and occ[2] == 0.0


def test_reviewer_counts_leave_null_reviewers_ungrouped(spark, tmp_path):
    ddl = "listing_id bigint, id bigint, date string, reviewer_id bigint, reviewer_name string, comments string"
    # Invented review rows for the test.
    rows = [(1, 10, "2020-01-05", 7, None, None), (1, 11, "2020-02-05", 7, "Ann", ""),
            (2, 12, None, None, "Bo", "Great stay 👍🏽"), (2, 13, "2020-03-01", None, "Cy", "ok"),
            (2, 12, "2021-01-01", 9, "Bo", "edited")]
    write_parts(spark, tmp_path, "reviews", [rows], ddl)
    out = {r["id"]: r for r in cleaning.clean_reviews(read_raw(spark, str(tmp_path), "reviews")).collect()}
    assert len(out) == 4
    assert out[10]["reviews_by_reviewer"] == 2 and out[12]["reviews_by_reviewer"] is None
    assert out[10]["reviewer_name"] == "Anonymous" and out[10]["review_length"] == 19
    assert out[11]["review_length"] == 0 and out[12]["review_length"] == len("Great stay 👍🏽")
    assert out[12]["comments"] == "Great stay 👍🏽" and out[12]["review_year"] is None
    assert out[13]["review_quarter"] == 1
