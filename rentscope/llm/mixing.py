"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words of the whole mix are divided into blocks of equal size. Sources
receive blocks by highest quotients (target / 1, / 3, / 5, ...), and the blocks
of a source go to its shards in the same way, so each shard has an integer
quota. Within a shard the documents lie in a seeded order, end to end; the quota
is taken from the start and, when it exceeds the shard, goes round again. At most
one document of a shard is therefore cut, and repeats differ by at most one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rentscope.llm.words import BLANK, WORD, numbered, stored, word_count
from rentscope.session import written

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 16
SHARDS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) plus ``target``: its share of all words by weight.

    Weights repeat over the sources in order of their names, NULL last. No target exceeds
    ``max_repeats`` times its source; the excess goes to the others by weight. The windows run
    over one row per source.
    """
    by_name = W.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())
    everything = W.partitionBy(F.lit(1))
    weighted = (sizes.withColumn("place", F.row_number().over(by_name))
                .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))),
                                            (F.col("place") - 1) % len(weights)))
                .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
                .withColumn("fills_at", F.col("cap") / F.col("weight"))
                .withColumn("total", F.sum("source_size").over(everything)))
    # Sources fill up in the order of cap / weight: at the first one that does not, the words
    # left over per weight are the common level of it and all after it.
    order = W.partitionBy(F.lit(1)).orderBy("fills_at", "place")
    before, rest = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (weighted.withColumn("level", level)
            .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("fills_at"), F.col("level")),
                                          F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "place")))
                        .over(everything))
            .select("source", "source_size", "total",
                    F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target")))


def apportion(cells: DataFrame, group: Column, weight: str, seats: str, order: Sequence[Column]) -> DataFrame:
    """``cells`` plus ``quota``: the seats of each group given to its cells by highest quotients.

    Only quotients near the last one that wins are listed, at most about four per cell: a cell
    surely has the seats it gets at the divisor that gives out too few, and none beyond those at
    the divisor that gives out too many. Equal quotients go by ``order``.
    """
    of_group = W.partitionBy(group)
    n, total = F.count(F.lit(1)).over(of_group), F.sum(F.col(weight).cast("double")).over(of_group)

    def seats_at(shift: Column) -> Column:
        return F.floor(F.try_divide(F.col(weight) * (F.col(seats) + shift), total) + 0.5)

    bounded = (cells.withColumn("_cell", F.struct(*cells.columns)).withColumn("_group", group)
               .withColumn("_low", F.greatest(F.coalesce(seats_at(-n / 2), F.lit(0)) - 1, F.lit(0)))
               .withColumn("_high", F.greatest(F.coalesce(seats_at(n / 2), F.lit(0)) + 1, F.col("_low"))))
    left = F.col(seats) - F.sum("_low").over(W.partitionBy("_group"))
    listed = (bounded.withColumn("_left", left)
              .withColumn("_seat", F.explode(F.sequence("_low", "_high")))
              .withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") + 1)))
    rank = F.row_number().over(W.partitionBy("_group").orderBy(F.desc("_quotient"), *order, "_seat"))
    won = F.count_if((F.col("_rank") <= F.col("_left")) & (F.col("_quotient") > 0))
    return (listed.withColumn("_rank", rank).groupBy("_cell").agg((F.first("_low") + won).cast("long").alias("quota"))
            .select("_cell.*", "quota"))


def seeded_place(seed: int, shards: int) -> dict[str, Column]:
    """Where a document lies: its shard, and its place in the order of the shard."""
    place = F.xxhash64(F.lit(seed), "doc_id")
    return {"place": place, "shard": F.pmod(place, F.lit(shards))}


def laid_out(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, shards: int = SHARDS,
             weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: how many times its shard is taken whole (``rounds``), and how many of
    its words the last, partial round takes (``again``)."""
    sized = written(numbered(docs.select("doc_id", "source", "text"), "row").select(
        "row", "doc_id", "source", word_count(F.col("text")).alias("size"),
        *[c.alias(name) for name, c in seeded_place(seed, shards).items()]), "document-sizes")
    cells = written(sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")), "shard-sizes")
    targets = source_targets(cells.groupBy("source").agg(F.sum("shard_size").alias("source_size")),
                             weights, max_repeats)
    targets = targets.withColumn("blocks", F.round(F.col("total") / block_words).cast("long"))
    quotas = written(apportion(targets, F.lit(1), "target", "blocks", [F.col("source").asc_nulls_last()])
                     .withColumnRenamed("quota", "source_blocks"), "source-quotas")
    by_shard = cells.join(quotas.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    plan = written(apportion(by_shard, F.struct("source"), "shard_size", "source_blocks", [F.col("shard")]).select(
        F.col("source").alias("_s"), F.col("shard").alias("_h"), "shard_size", "source_size", "target",
        F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats).alias("words")), "shard-quotas")
    laid = W.partitionBy("source", "shard").orderBy("place", "row").rowsBetween(W.unboundedPreceding, -1)
    lain = (sized.withColumn("start", F.coalesce(F.sum("size").over(laid), F.lit(0).cast("long")))
            .join(plan, F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_h"))))
    rounds = F.coalesce(F.expr("try_divide(words - words % shard_size, shard_size)").cast("long"), F.lit(0).cast("long"))
    rest = F.coalesce(F.expr("try_mod(words, shard_size)"), F.lit(0).cast("long"))
    again = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), rest - F.col("start")))
    return lain.select("row", "doc_id", "source", "shard", "place", "size", "source_size", "target",
                       rounds.alias("rounds"), again.alias("again"))


def mix_plan(docs: DataFrame, **options) -> DataFrame:
    """One row per document: row, doc_id, size, source_size, target, taken (words, repeats counted).

    A NULL or empty text has size 0 and nothing taken. Only sizes are shuffled, and a source's
    rows are spread over its shards. Same rows, same seed: same plan. Options are those of ``laid_out``.
    """
    return laid_out(docs, **options).select("row", "doc_id", "size", "source_size", "target",
                                            (F.col("size") * F.col("rounds") + F.col("again")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0, shards: int = SHARDS, **options) -> DataFrame:
    """The documents of the mix, all columns of ``docs``: repeated as often as the plan says.

    The plan comes down to one row per source and shard: how often the shard is taken whole, and
    the last document of its partial round, which all before it join once more. So each document
    is decided where it lies, and no text is shuffled. The last document may appear with only the
    words taken, blanks between them kept.
    """
    docs = stored(docs)
    taken = laid_out(docs, seed=seed, shards=shards, **options)
    last = F.when(F.col("again") > 0, F.struct("place", "row"))
    plan = written(taken.groupBy("source", "shard").agg(
        F.max("rounds").alias("rounds"), F.max(last).alias("last"), F.max_by("again", last).alias("words")), "mix-plan")

    own = numbered(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", "text"), "row")
    own = own.withColumns(seeded_place(seed, shards))
    own = own.withColumn("at", F.struct("place", "row")).select("doc", "source", "text", "shard", "at")
    plan = plan.select(F.col("source").alias("of"), F.col("shard").alias("part"), "rounds", "last", "words")
    joined = own.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
    # NULL stands for a whole copy, a number for the first words of the text.
    once_more = F.when(F.col("at") < F.col("last"), F.array(F.lit(None).cast("long"))).when(
        F.col("at") == F.col("last"), F.array("words")).otherwise(F.array().cast("array<bigint>"))
    whole = F.array_repeat(F.lit(None).cast("long"), F.col("rounds").cast("int"))
    copies = joined.where(F.col("text").rlike(WORD)).withColumn("cut", F.explode(F.concat(whole, once_more)))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(BLANK + "*" + WORD), F.lit(0)),
                                F.lit(1), F.col("cut").cast("int")), "")
    text = F.when(F.col("cut").isNull() | (F.col("cut") >= word_count(F.col("text"))), F.col("text")).otherwise(part)
    columns = {name: F.col("doc")[name] for name in docs.columns}
    result = copies.withColumn("text", text)
    columns["text"] = F.col("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return result.select(*[c.alias(name) for name, c in columns.items()])
