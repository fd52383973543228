"""Writers: Parquet outputs, catalog tables and the CSV export for BI tools.

Replacing a catalog table writes a new folder and then moves the table there, so
readers always find a whole table, and a result obtained earlier can still be read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# CSV dialect of the export: quoted with '"', quotes doubled, nothing trimmed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` at the Parquet files already written at ``path``.

    A table of the same columns moves in one step; only changed columns need a new table.
    """
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == spark.read.parquet(path).schema:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def replace_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace catalog table ``name`` with ``df``, stored as Parquet in a new folder under ``path``."""
    folder = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    register_table(spark, name, folder)
    return spark.table(name)


def append_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path`` by column name and register it."""
    if table_exists(spark, path):
        current = spark.read.parquet(path).columns
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in current])
    df.write.mode("append").parquet(path)
    register_table(spark, name, path)
    return spark.table(name)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when Parquet data can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def to_csv_frame(df: DataFrame) -> DataFrame:
    """Array columns as JSON text so that every value fits one CSV field."""
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType)
                       else F.col(f.name) for f in df.schema.fields])


def export_csv(df: DataFrame, path: str) -> T.StructType:
    """Write ``df`` as header CSV at ``path``; returns the schema to read it back with."""
    frame = to_csv_frame(df)
    frame.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return frame.schema


# On read, an unquoted empty field is NULL and a quoted one ("") the empty string: the reader
# gives unquoted empty fields this marker, which then reads as NULL.
READ_NULL_MARKER = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by export_csv back with its types."""
    return (spark.read.schema(schema)
            .options(**{**CSV_OPTIONS, "emptyValue": "", "nullValue": READ_NULL_MARKER})
            .option("multiLine", "true").option("enforceSchema", "false").csv(path))
