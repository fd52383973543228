"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed number of characters. The distinct blocks
are sorted and numbered, so that a block's number is its name. Adjacent names
are then joined in pairs, and the distinct pairs sorted and named in the same
way, until one name is left for each text. Texts are equal exactly when they
end with the same name after the same number of steps.

Blocks travel once, after equal ones of a task are merged; from then on each is
known by a 128-bit key. Grouping the blocks by key proves that no two different
ones share it; should that ever happen, the job stops instead of merging
different texts. Names are written before they are joined, so adaptive
execution can split the rows of a block or text that very many documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.words import numbered, stored, without_rows
from rentscope.session import written

BLOCK_CHARS = 4096


def sorted_names(keys: DataFrame) -> DataFrame:
    """``keys`` (distinct rows) sorted over all partitions, each with an integer ``name``."""
    return written(keys.orderBy(*keys.columns).withColumn("name", F.monotonically_increasing_id()), "names")


def block_keys(block: Column) -> list[Column]:
    return [F.xxhash64(block).alias("k1"), F.xxhash64(F.lit(1), block).alias("k2")]


def text_names(texts: DataFrame) -> DataFrame:
    """(row, steps, name) for each row of ``texts`` (row, text); equal texts share steps and name."""
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)))
    cut = texts.select("row", F.posexplode(blocks).alias("place", "block"))
    distinct = cut.select("block").distinct().select(*block_keys(F.col("block"))).groupBy("k1", "k2").count()
    proven = distinct.where(F.when(F.col("count") > 1, F.raise_error(
        F.lit("two different text blocks share a key"))).otherwise(F.lit(True)))
    names = sorted_names(proven.select("k1", "k2"))
    named = written(cut.select("row", "place", *block_keys(F.col("block"))).join(names, ["k1", "k2"])
                    .select("row", "place", "name"), "named-blocks")
    done, steps = [], 0
    while True:
        # The texts that still have several names are those with a second one.
        several = named.where("place = 1").select("row")
        if several.isEmpty():
            done.append(named.select("row", F.lit(steps).alias("steps"), "name"))
            break
        counted = named.join(several.withColumn("more", F.lit(True)), "row", "left")
        done.append(counted.where("more IS NULL").select("row", F.lit(steps).alias("steps"), "name"))
        half = F.floor(F.col("place") / 2).cast("int").alias("place")
        is_left = F.col("place") % 2 == 0
        pairs = written(counted.where("more").groupBy("row", half).agg(
            F.max(F.when(is_left, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(~is_left, F.col("name"))), F.lit(-1)).alias("b")), "name-pairs")
        named = written(pairs.join(sorted_names(pairs.select("a", "b").distinct()), ["a", "b"])
                        .select("row", "place", "name"), "named-blocks")
        steps += 1
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: row, doc_id, text_sha256, keep_row, keep_id, group_size, kept.

    Of equal texts the row with the largest doc_id stays; a NULL doc_id only stays when no other
    is there, and of rows that repeat the same id exactly one stays. A NULL text counts as empty.
    """
    texts = numbered(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "row")
    named = written(text_names(texts.select("row", "text")), "text-names")
    facts = written(texts.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256")), "text-facts")
    members = written(facts.join(named, "row"), "members")
    groups = written(members.groupBy("steps", "name").agg(
        F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("keep_row"),
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    return members.join(groups, ["steps", "name"]).select(
        "row", "doc_id", "text_sha256", "keep_row", "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without all but one of equal texts."""
    docs = stored(docs)
    dropped = written(duplicate_groups(docs).where("NOT kept").select("row"), "dropped")
    return without_rows(docs, dropped)
