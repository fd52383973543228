"""Streaming occupancy, exactly-once review ingest and review counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.functions import first_of_month, parse_date
from rentscope.operators.cleaning import first_in_file_order
from rentscope.operators.metrics import occupied
from rentscope.session import written
from rentscope.sources.sinks import read_if_exists, write_parquet
from rentscope.sources.tables import DELIVERY


# Files read per micro-batch. Each batch rewrites the complete results (occupancy) or probes the
# staged ids (review ingest), so fewer, larger batches are cheaper.
FILES_PER_TRIGGER = 64


def table_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None = None,
                 max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """New Parquet files of a raw table in ``source_dir`` as a stream, with ``_delivery``.

    The table may be one file or a folder of part files; ``glob`` picks files by name instead.
    """
    stream = (spark.readStream.schema(schemas.struct_type(table))
              .option("maxFilesPerTrigger", max_files_per_trigger))
    stream = (stream.option("pathGlobFilter", glob).parquet(source_dir) if glob
              else stream.parquet(f"{source_dir}/{table}.parque[t]"))  # a stream takes a single file by pattern only
    return stream.withColumn(DELIVERY, F.struct(F.col("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("pos")))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _complete_to_table(agg: DataFrame, out: str) -> str:
    """Run a complete-mode aggregation, replacing the results table after every batch."""
    results = f"{out}/results"

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_parquet(batch, results)

    _run(agg.writeStream.outputMode("complete").foreachBatch(write), f"{out}/checkpoint")
    return results


def listing_occupancy_stream(spark: SparkSession, source_dir: str, out: str,
                             glob: str | None = None,
                             files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Per-listing occupancy kept current while calendar files arrive."""
    cal = table_stream(spark, source_dir, "calendar", glob, files_per_trigger)
    agg = (cal.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(occupied()).alias("occupied")))
    results = _complete_to_table(agg, out)
    r = spark.read.parquet(results)
    return r.select("listing_id", (F.col("occupied").cast("double") / F.col("rows") * 100)
                    .alias("occupancy_rate"), "rows")


def daily_occupancy_stream(spark: SparkSession, source_dir: str, out: str,
                           glob: str | None = None,
                           files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Market occupancy per valid calendar day kept current while calendar files arrive."""
    cal = (table_stream(spark, source_dir, "calendar", glob, files_per_trigger)
           .withColumn("day", parse_date("date")))
    agg = (cal.where(F.col("day").isNotNull()).groupBy("day")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(occupied()).alias("occupied_rows")))
    results = _complete_to_table(agg, out)
    r = spark.read.parquet(results)
    return r.select(F.col("day").alias("date"), "rows", "occupied_rows",
                    (100 * F.col("occupied_rows") / F.col("rows")).alias("occupancy_rate"))


REVIEW_RAW_COLUMNS = [c for c, _ in schemas.REVIEWS_COLUMNS]


def repeated_ids(ids: DataFrame) -> DataFrame:
    """The values of ``id`` that occur more than once, written down so that Spark knows how few they are."""
    return written(ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id"), "repeated-ids")


def review_ingest_stream(spark: SparkSession, source_dir: str, out: str,
                         glob: str | None = None,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> dict[str, str]:
    """Exactly-once review staging that keeps the first row of each id in file order.

    Per micro-batch: keep the first row per id, drop those that an earlier batch
    has staged from an earlier place, and write the survivors into the batch's
    own ``epoch=N`` folder, replacing it. A replayed batch rewrites the same
    folder with the same rows. Only ids are compared at first: rows whose id
    occurs once go straight from the delivery to the staging folder.
    Files may arrive in any order: a row from an earlier place than the staged
    one is staged as well and takes over its id, so results do not depend on
    how files are dealt into batches. Monthly review counts are written as
    deltas, in which a row that was taken over counts negatively.

    Everything runs in the JVM. The staged ids are read once or twice per
    micro-batch, so triggers should be spaced (hourly or daily deliveries),
    not per second.
    """
    staging = f"{out}/staging"
    deltas = f"{out}/monthly_deltas"

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col("id").isNotNull()).select(*REVIEW_RAW_COLUMNS, DELIVERY)
        seen = read_if_exists(spark, staging)
        earlier = None if seen is None else seen.where(F.col("epoch") < epoch_id)
        ids = rows.select("id")
        repeated = repeated_ids(ids if earlier is None else ids.union(earlier.select("id")))
        firsts = first_in_file_order(rows.join(repeated, "id", "left_semi"), "id")
        if earlier is not None:
            staged = earlier.join(repeated, "id", "left_semi").select(F.col("id").alias("_id"),
                                                                      F.col(DELIVERY).alias("_place"))
            before = (F.col("id") == F.col("_id")) & (F.col("_place") < F.col(DELIVERY))
            firsts = firsts.join(staged, before, "left_anti")
        write_parquet(rows.join(repeated, "id", "left_anti").unionByName(firsts).select(*rows.columns),
                      f"{staging}/epoch={epoch_id}")
        fresh = spark.read.parquet(f"{staging}/epoch={epoch_id}")
        counted = fresh.select("listing_id", "date", "review_scores_rating", F.lit(1).alias("sign"))
        if earlier is not None:
            taken_over = fresh.select("id").join(repeated, "id", "left_semi")
            replaced = first_in_file_order(earlier.join(taken_over, "id", "left_semi"), "id")
            counted = counted.union(replaced.select("listing_id", "date", "review_scores_rating", F.lit(-1)))
        rated = F.when(F.col("review_scores_rating").isNotNull(), F.col("sign")).otherwise(0)
        monthly = (counted.withColumn("_d", parse_date("date")).where(F.col("_d").isNotNull())
                   .groupBy("listing_id", first_of_month("_d").alias("month"))
                   .agg(F.sum("sign").alias("reviews"), F.sum(rated).alias("rated")))
        write_parquet(monthly, f"{deltas}/epoch={epoch_id}")

    reviews = table_stream(spark, source_dir, "reviews", glob, files_per_trigger)
    _run(reviews.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return {"staging": staging, "monthly_deltas": deltas}


def staged_reviews(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The first row of each id staged by review_ingest_stream, raw columns only."""
    df = read_if_exists(spark, paths["staging"])
    if df is None:
        return None
    repeated = repeated_ids(df.select("id"))
    firsts = first_in_file_order(df.join(repeated, "id", "left_semi"), "id")
    return df.join(repeated, "id", "left_anti").unionByName(firsts).select(*REVIEW_RAW_COLUMNS)


def review_monthly_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Current monthly review counts: the per-batch deltas summed by key, without months that were emptied."""
    d = spark.read.parquet(paths["monthly_deltas"])
    return d.groupBy("listing_id", "month").agg(F.sum("reviews").cast("bigint").alias("reviews"),
                                                 F.sum("rated").cast("bigint").alias("rated")).where("reviews > 0")
