"""Words and row numbers shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A NULL text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rentscope.session import written

BLANKS = " \t\n\x0b\x0c\r"
BLANK = r"[\x20\x09-\x0D]"
BLANK_RUN = BLANK + "+"
WORD = r"[^\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array without any."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(inner, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, BLANK_RUN))


def word_count(text: Column) -> Column:
    """Number of words of a text (long)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` if it only picks rows and columns of one Parquet table, else a copy written once."""
    plan = docs._jdf.queryExecution().analyzed()
    steady = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    if steady and plan.nodeName() == "LogicalRelation" and plan.relation().toString().lower() == "parquet":
        return docs
    return written(docs, "stored-rows")


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a row number that repeated ids do not share.

    Rows count by file path, then by place in the file, so every scan gives a row the same number,
    however it is cut into tasks. Whoever numbers the same ``docs`` twice passes it through
    ``stored`` first. The window runs over one row per file.
    """
    docs = stored(docs)
    origin = docs.metadataColumn("_metadata")
    placed = docs.select("*", origin["file_path"].alias("_file"), origin["row_index"].alias("_at"))
    files = placed.groupBy("_file").agg((F.max("_at") + 1).alias("_rows"))
    before = W.partitionBy(F.lit(1)).orderBy("_file").rowsBetween(W.unboundedPreceding, -1)
    starts = written(files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")),
                     "file-starts")
    return (placed.join(F.broadcast(starts), "_file").withColumn(name, F.col("_start") + F.col("_at"))
            .drop("_file", "_at", "_start"))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the row numbers in ``dropped`` (row), all columns unchanged.

    The caller's columns travel in one struct, so none can clash with a helper column.
    """
    own = numbered(docs.select(F.struct(*docs.columns).alias("doc")), "row")
    return own.join(dropped, "row", "left_anti").select("doc.*")
