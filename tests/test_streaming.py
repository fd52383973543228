"""Streaming jobs equal the batch results for any batching, and restarts add nothing."""

import pytest
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.operators import cleaning
from rentscope.plans import streams
from rentscope.sources.tables import read_raw
from rentscope.streaming import jobs
from tests import oracle


def split_into_files(spark, data_dir, table, folder, n_files, last_first=False):
    """Copy a raw table into ``n_files`` Parquet files whose paths keep the delivery order.

    With ``last_first`` the files are written, and so arrive, in the opposite order.
    """
    raw = read_raw(spark, data_dir, table)
    ordered = raw.withColumn("_pos", F.col("_delivery.pos")).drop("_delivery")
    total = ordered.count()
    step = -(-total // n_files)
    for i in sorted(range(n_files), reverse=last_first):
        part = ordered.where((F.col("_pos") >= i * step) & (F.col("_pos") < (i + 1) * step))
        part.orderBy("_pos").drop("_pos").coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return folder


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_review_dedup_stream_keeps_first_row_across_batches(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    src = split_into_files(spark, data, "reviews", str(tmp_path / "src"), 4)
    paths = jobs.review_ingest_stream(spark, src + "/*", str(tmp_path / "out"), glob="*.parquet",
                                      files_per_trigger=1)
    staged = jobs.staged_reviews(spark, paths)
    expected = cleaning.first_in_file_order(read_raw(spark, data, "reviews"), "id").drop("_delivery")
    assert as_set(staged) == as_set(expected.select(*staged.columns))
    again = jobs.review_ingest_stream(spark, src + "/*", str(tmp_path / "out"), glob="*.parquet",
                                      files_per_trigger=1)
    assert jobs.staged_reviews(spark, again).count() == staged.count()
    paired = jobs.review_ingest_stream(spark, src + "/*", str(tmp_path / "paired"), glob="*.parquet",
                                       files_per_trigger=2)
    assert as_set(jobs.staged_reviews(spark, paired)) == as_set(staged)
    counts = as_set(jobs.review_monthly_counts(spark, paths))
    sql = (oracle.SQL_DIR / "stream_review_monthly_counts.sql").read_text()
    _, rows = oracle.duckdb_rows(sql, data)
    assert counts == sorted(rows)


@pytest.mark.parametrize("files_per_trigger", [1, 2, 64])
def test_reviews_do_not_depend_on_the_order_of_arrival(spark, data_root, tmp_path, files_per_trigger):
    data = f"{data_root}/odd"
    src = split_into_files(spark, data, "reviews", str(tmp_path / "src"), 5, last_first=True)
    paths = jobs.review_ingest_stream(spark, src + "/*", str(tmp_path / "out"), glob="*.parquet",
                                      files_per_trigger=files_per_trigger)
    expected = cleaning.first_in_file_order(read_raw(spark, data, "reviews"), "id").drop("_delivery")
    staged = jobs.staged_reviews(spark, paths)
    assert as_set(staged) == as_set(expected.select(*staged.columns))
    _, rows = oracle.duckdb_rows((oracle.SQL_DIR / "stream_review_monthly_counts.sql").read_text(), data)
    assert as_set(jobs.review_monthly_counts(spark, paths)) == sorted(rows)


def test_reviews_with_ids_of_their_own_are_staged_as_delivered(spark, tmp_path):
    # Reviews made up for the test; only id 5 is repeated.
    ids = [*range(900, 100, -1), 5, 5]
    rows = [(1, i, "2024-05-01", 3, "Ada", f"stay {at}", 4.0) for at, i in enumerate(ids)]
    source = str(tmp_path / "src")
    spark.createDataFrame(rows, schemas.struct_type("reviews")).coalesce(1).write.parquet(f"{source}/reviews.parquet")
    paths = jobs.review_ingest_stream(spark, source, str(tmp_path / "out"))
    staged = [r["id"] for r in spark.read.parquet(paths["staging"]).orderBy(F.input_file_name(), "_metadata.row_index")
              .collect()]
    assert [i for i in staged if i != 5] == ids[:-2] and staged.count(5) == 1
    assert {r["comments"] for r in jobs.staged_reviews(spark, paths).where("id = 5").collect()} == {"stay 800"}


def test_stream_reads_a_table_stored_as_a_folder(spark, data_root, tmp_path, fresh_output):
    source = spark.read.parquet(f"{data_root}/sf0.001/calendar.parquet")
    source.repartition(5).write.parquet(str(tmp_path / "parts" / "calendar.parquet"))
    one = streams.stream_listing_occupancy(spark, f"{data_root}/sf0.001").collect()
    parts = streams.stream_listing_occupancy(spark, str(tmp_path / "parts")).collect()
    assert len(one) > 0 and sorted(map(str, parts)) == sorted(map(str, one))
