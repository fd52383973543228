"""Reading raw deliveries.

Every raw row carries ``_delivery``: a struct (file path, row position) that
orders rows exactly as delivered ("files by path, then row position"). It is
taken from the Parquet scan's hidden ``_metadata`` columns, so it costs no
shuffle and does not depend on how files are split into tasks. First-wins
rules order by it; it is dropped from every output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope import schemas

DELIVERY = "_delivery"


def table_path(data_dir: str, name: str) -> str:
    """Location of one raw table inside a delivery folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def bind_by_name(df: DataFrame, table: str, keep: tuple = ()) -> DataFrame:
    """Cast declared columns by name, fail on a missing required column.

    Declared columns come first in declared order, then undeclared columns
    in their delivered order; absent optional columns stay absent.
    """
    columns, required = schemas.TABLES[table]
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{table}: required column(s) missing: {', '.join(missing)}")
    declared = [c for c, _ in columns]
    out = [F.col(c).cast(t).alias(c) for c, t in columns if c in present]
    extra = [F.col(c) for c in df.columns if c not in declared and c not in keep]
    return df.select(*out, *extra, *[F.col(c) for c in keep if c in present])


def read_raw(spark: SparkSession, data_dir: str, table: str, ordered: bool = True) -> DataFrame:
    """Read one raw table of a delivery, bound by name.

    With ``ordered`` the rows carry ``_delivery``. Tables whose jobs never
    depend on delivery order are read without it: once the scan's hidden
    position column is referenced, Spark produces it even where it is
    later pruned.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    if not ordered:
        return bind_by_name(df, table)
    df = df.withColumn(DELIVERY, F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("pos")))
    return bind_by_name(df, table, keep=(DELIVERY,))


def read_reference(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a small fixed lookup table (neighbourhoods, holidays), bound by name."""
    return bind_by_name(spark.read.parquet(table_path(data_dir, table)), table)


def delivery_order(df: DataFrame) -> DataFrame:
    """Turn ``_delivery`` into a gap-free 0-based ``input_order``.

    Rows per file are counted (one row per file), a running total over the
    files sorted by path gives each file's first position, and each row adds
    its position within the file. Only the per-file table is sorted, so the
    cost does not grow with the rows of a file.
    """
    files = (df.groupBy(F.col(f"{DELIVERY}.file").alias("_file"))
             .agg(F.count(F.lit(1)).alias("_rows")))
    by_path = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(by_path), F.lit(0)).alias("_start"))
    joined = df.join(F.broadcast(starts), F.col(f"{DELIVERY}.file") == F.col("_file"), "inner")
    return (joined.withColumn("input_order", (F.col("_start") + F.col(f"{DELIVERY}.pos")).cast("bigint"))
            .drop("_file", "_start"))


def with_input_order(df: DataFrame) -> DataFrame:
    """Public form of delivery_order that also drops ``_delivery``."""
    return delivery_order(df).drop(DELIVERY)
